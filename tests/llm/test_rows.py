import pytest
from pyspark.sql.functions import col, lit

from factorloom.llm.rows import AliasedFrame


def test_outputs_replace_columns_case_insensitively_and_preserve_others(spark):
    aliased = AliasedFrame(
        spark.sql("SELECT 1 AS TEXT, 2 AS text, 3 AS twin, 4 AS twin, 5 AS `a.b`")
    )
    result_df = aliased.release(
        aliased.rows.withColumn("twin", lit(9)),
        text=aliased["text"] * 10,
        new=col("twin"),
    )
    assert result_df.columns == ["text", "twin", "twin", "a.b", "new"] and tuple(
        result_df.first()
    ) == (20, 3, 4, 5, 9)
    with pytest.raises(ValueError, match="no column 'absent'"):
        aliased.select(text="absent")
