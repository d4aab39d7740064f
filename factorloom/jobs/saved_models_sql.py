"""DuckDB reference query for the expected tensor shapes and checksums after a save/load round trip."""

MODEL_SAVE_LOAD = """
SELECT model_name, tensor, count(*) AS n_rows, max(len(vals))::INT AS width,
       count(*) FILTER (row_name <> '') AS named_rows, sum(list_sum(list_transform(vals, lambda x: abs(x)))) AS abs_sum,
       sum((row_no + 1) * list_sum(list_transform(vals, lambda x, i: abs(x) * i))) AS checksum
FROM saved_weights GROUP BY model_name, tensor"""
