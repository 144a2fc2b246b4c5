"""DuckDB SQL for :mod:`tastegrid.queries.files`."""

_WHITESPACE = r"[ \t\n\v\f\r]"


def _trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE}+|{_WHITESPACE}+$', '', 'g')"


def _parse_integer_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS BIGINT) END"


def _parse_decimal_sql(expr: str) -> str:
    cast_expr = f"try_cast({expr} AS DOUBLE)"
    pattern = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def _parse_lines_sql(table: str) -> str:
    return f"""
    split AS (SELECT *, [{_trim_sql("f")} FOR f IN string_split(line, ',')] AS fields FROM {table}),
    parsed AS (
        SELECT *, {_parse_integer_sql("fields[1]")} AS user_id, {_parse_integer_sql("fields[2]")} AS item_id,
               {_parse_decimal_sql("fields[3]")} AS rating
        FROM split)"""


PARSED_RATINGS = _parse_lines_sql("rating_lines")

PARSED_POINTS = f"""
    split AS (
        SELECT line_no, [{_parse_decimal_sql("t")} FOR t IN regexp_split_to_array(line, '{_WHITESPACE}') IF t != ''] AS numbers
        FROM point_lines),
    parsed AS (
        SELECT line_no, len(numbers)::INT AS n_tokens,
               CASE WHEN list_count(numbers) < n_tokens THEN 'bad_token'
                    WHEN n_tokens != 8 THEN 'bad_length' ELSE 'ok' END AS status,
               CASE WHEN status = 'ok' THEN numbers END AS vec
        FROM split WHERE len(numbers) > 0)"""

READ_RATINGS = f"""WITH {PARSED_RATINGS}
    SELECT line_no, user_id, item_id, rating FROM parsed
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL"""

READ_INTERACTIONS = f"""WITH {PARSED_RATINGS}
    SELECT user_id, item_id, count(*) AS n_lines FROM parsed
    WHERE len(fields) = 4 AND user_id IS NOT NULL AND item_id IS NOT NULL GROUP BY ALL"""

READ_SCORE_REQUESTS = f"""WITH {_parse_lines_sql("request_lines")}
    SELECT line_no, user_id, item_id, string_split({_trim_sql("line")}, ',')[3] AS ts FROM parsed
    WHERE len(fields) = 3 AND user_id IS NOT NULL AND item_id IS NOT NULL"""

READ_POINTS = f"WITH {PARSED_POINTS} SELECT * FROM parsed"

RATING_FILE_AUDIT = f"""WITH {PARSED_RATINGS}
    SELECT reader,
           CASE WHEN fields = [''] THEN 'blank'
                WHEN if(reader = 'explicit', len(fields) < 3, len(fields) != 4) THEN 'field_count'
                WHEN user_id IS NULL OR item_id IS NULL THEN 'bad_id'
                WHEN reader = 'explicit' AND rating IS NULL THEN 'bad_rating'
                WHEN reader = 'explicit' AND rating <= 0 THEN 'not_positive'
                ELSE 'kept' END AS verdict,
           count(*) AS n_lines, min(line_no) AS first_line_no
    FROM parsed, (VALUES ('explicit'), ('implicit')) readers(reader) GROUP BY ALL"""
