"""DuckDB SQL fragments for parsing text formats, shared by the jobs' reference queries."""

NUMBER = r"[+-]?[0-9]{1,20}(\.[0-9]*)?([eE][+-]?[0-9]{1,2})?"
INTEGER = "[0-9]{1,9}"


def words(text_expr: str) -> str:
    return f"list_filter(string_split({text_expr}, ' '), lambda word: word <> '')"
