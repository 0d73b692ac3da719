"""Captures of an archive that are no web pages."""

import gzip

from scopecast.llm import archives


def test_name_lookups_become_resources(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    about, answer = b"1 0 t\nURL IP-address Archive-date Content-type Archive-length\n", b"20200102030405\ne.com. 60 IN A 192.0.2.1\n"
    (tmp_path / "arc" / "a.arc").write_bytes(
        b"filedesc://a.arc 0.0.0.0 20200102030405 text/plain %d\n%b\n" % (len(about), about)
        + b"dns:e.com 192.0.2.9 20200102030405 text/dns %d\n%b\n" % (len(answer), answer))
    archives.arc_to_warc(spark, str(tmp_path / "arc"), str(tmp_path / "warc"))
    (row,) = archives.read_warc(spark, str(tmp_path / "warc")).collect()
    assert (row["record_type"], row["url"], bytes(row["payload"])) == ("resource", "dns:e.com", answer)
    text = b"".join(p.read_bytes() for p in (tmp_path / "warc").glob("*.gz"))
    assert b"Content-Type: text/dns" in gzip.decompress(text)
