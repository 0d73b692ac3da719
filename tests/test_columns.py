import pytest

from scopecast.functions.columns import drop_columns, matching_names, select_columns


def test_columns_by_name_and_pattern(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "entity_id int, `sect_A.1_pct` int, sect_B_pct int, sdg_id_3 int")
    assert matching_names(df, regex=r"_pct$") == ["sect_A.1_pct", "sect_B_pct"]
    assert matching_names(df, like="id") == ["entity_id", "sdg_id_3"]
    assert drop_columns(df, ["sect_A.1_pct"]).columns == ["entity_id", "sect_B_pct", "sdg_id_3"]
    assert select_columns(df, ["sdg_id_3", "sect_A.1_pct"]).first() == (4, 2)
    with pytest.raises(KeyError, match="nowhere"):
        drop_columns(df, ["nowhere"])
