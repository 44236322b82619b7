"""Validation and typing of one CSV record held in a string column.

A record is comma-separated; a field is either bare (no comma, no double quote)
or wrapped in double quotes, inside which a doubled quote stands for one quote
and commas are literal. Spaces and tabs around a field are padding. The shape
of the whole record is checked with one anchored pattern, so an unclosed quote,
text after a closing quote or a wrong field count fails the record; the fields
are then taken with a second pattern. Both run in the JVM.

The typing helpers work on DataFrames in layers: each costly expression (the
two pattern matches, the field array) is computed once in its own projection
and later layers refer to it by name. Nesting them into one expression would
copy the pattern matches into every output column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.text import PAD_CHARS

# All repetitions are possessive: none gives back what it took, so a line that
# does not match fails in one pass, however much padding it has.
_QUOTED = '"[^"]*+(?:""[^"]*+)*+"'
_BARE = '[^,"]*+'
_PAD = "[ \\t]*+"
_FIELD = f"{_PAD}(?:{_QUOTED}|{_BARE}){_PAD}"
# One field with the comma before it, matched on the record with a comma put in
# front, so that every match (even of an empty first field) consumes text.
FIELD_PATTERN = f",{_PAD}({_QUOTED}|{_BARE}){_PAD}(?=,|\\z)"

MATCH_FIELD_COUNT = 9
RESULT_FIELD_COUNT = 4
MATCH_COLUMNS = ["match_date", "home_team", "away_team", "home_score", "away_score", "tournament",
                 "city", "country", "neutral"]

_DATE_TEXT = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
# A saved host line: "FROM","TO",("CITY","COUNTRY"),MATCHES with optional quotes.
HOST_LINE_PATTERN = (
    f'^(?:"({_DATE_TEXT})"|({_DATE_TEXT})),'
    f'(?:"({_DATE_TEXT})"|({_DATE_TEXT})),'
    '\\((?:"([^"]*+(?:""[^"]*+)*+)"|([^,"()]*+)),'
    '(?:"([^"]*+(?:""[^"]*+)*+)"|([^,"()]*+))\\),'
    "([0-9]+)\\z"
)


def record_pattern(n_fields: int) -> str:
    """Anchored pattern for a record of exactly ``n_fields`` fields."""
    return "^" + ",".join([_FIELD] * n_fields) + "\\z"


def _unquote(f: Column) -> Column:
    inner = F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
    return F.btrim(F.when(f.startswith('"'), inner).otherwise(f), F.lit(PAD_CHARS))


def record_fields(line: Column, n_fields: int) -> Column:
    """Array of the unquoted, trimmed fields; NULL unless the record has ``n_fields``."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)
    return F.when(line.rlike(record_pattern(n_fields)), F.transform(raw, _unquote))


def computed_once(df: DataFrame, column: str) -> DataFrame:
    """Keep ``column`` as computed here, so later filters cannot inline its expression.

    Catalyst pushes filters below projections by substituting column
    expressions, which would evaluate a costly pattern match once per
    reference. Passing the value through a one-element generator keeps it a
    plain input column for everything above.
    """
    others = [c for c in df.columns if c != column]
    return df.select(*others, F.explode(F.array(F.col(column))).alias(column))


def real_date(text: Column) -> Column:
    """A yyyy-MM-dd text that names a real calendar day, as DATE; else NULL."""
    ok = (F.length(text) == 10) & text.rlike("^" + _DATE_TEXT + "\\z") & (F.substring(text, 1, 4) != "0000")
    return F.when(ok, F.try_to_date(text, "yyyy-MM-dd"))


def _score_ok(text: Column) -> Column:
    missing = (text == "") | (text == "NA")
    return missing | (text.rlike("^[+-]?[0-9]+\\z") & text.try_cast("int").isNotNull())


def _score(text: Column) -> Column:
    return F.when((text != "") & (text != "NA"), text.try_cast("int"))


def _nonempty(text: Column) -> Column:
    return F.when(text != "", text)


def with_match_columns(df: DataFrame, line: str, skip: Column | None = None) -> DataFrame:
    """Add ``_valid`` and the nine typed match columns for the cleaned line in ``line``.

    Valid means exactly nine fields, a real yyyy-MM-dd date, scores that are
    integers or NA or empty (NULL), and neutral TRUE/FALSE in any case or empty
    (NULL). Empty text fields become NULL. Typed columns are NULL unless valid.
    Rows where ``skip`` holds are not parsed at all.
    """
    fields = record_fields(F.col(line), MATCH_FIELD_COUNT)
    step = computed_once(df.withColumn("_f", fields if skip is None else F.when(~skip, fields)), "_f")
    step = step.withColumns({f"_f{i}": F.get(F.col("_f"), i) for i in range(MATCH_FIELD_COUNT)})
    step = step.withColumns({
        "_d": real_date(F.col("_f0")),
        "_nu": F.upper("_f8"),
    })
    valid = (F.col("_f").isNotNull() & F.col("_d").isNotNull() & _score_ok(F.col("_f3"))
             & _score_ok(F.col("_f4")) & ((F.col("_f8") == "") | F.col("_nu").isin("TRUE", "FALSE")))
    step = step.withColumn("_valid", F.coalesce(valid, F.lit(False)))
    v = F.col("_valid")
    typed = {
        "match_date": F.col("_d"),
        "home_team": _nonempty(F.col("_f1")),
        "away_team": _nonempty(F.col("_f2")),
        "home_score": _score(F.col("_f3")),
        "away_score": _score(F.col("_f4")),
        "tournament": _nonempty(F.col("_f5")),
        "city": _nonempty(F.col("_f6")),
        "country": _nonempty(F.col("_f7")),
        "neutral": F.when(F.col("_nu") == "TRUE", True).when(F.col("_nu") == "FALSE", False),
    }
    step = step.withColumns({name: F.when(v, expr) for name, expr in typed.items()})
    return step.drop("_f", "_d", "_nu", *[f"_f{i}" for i in range(MATCH_FIELD_COUNT)])


def with_result_columns(df: DataFrame, line: str) -> DataFrame:
    """Add ``_valid``, ``from_date``, ``to_date``, ``measure`` and ``name`` for a goals or
    tournaments result line ``"FROM","TO",N,"NAME"`` (N a non-negative integer, NAME non-empty)."""
    step = computed_once(df.withColumn("_f", record_fields(F.col(line), RESULT_FIELD_COUNT)), "_f")
    step = step.withColumns({f"_f{i}": F.get(F.col("_f"), i) for i in range(RESULT_FIELD_COUNT)})
    step = step.withColumns({
        "_from": real_date(F.col("_f0")),
        "_to": real_date(F.col("_f1")),
        "_measure": F.when(F.col("_f2").rlike("^[0-9]+\\z"), F.col("_f2").try_cast("bigint")),
    })
    valid = (F.col("_f").isNotNull() & F.col("_from").isNotNull() & F.col("_to").isNotNull()
             & F.col("_measure").isNotNull() & (F.col("_f3") != ""))
    step = step.withColumn("_valid", F.coalesce(valid, F.lit(False)))
    v = F.col("_valid")
    step = step.withColumns({
        "from_date": F.when(v, F.col("_from")),
        "to_date": F.when(v, F.col("_to")),
        "measure": F.when(v, F.col("_measure")),
        "name": F.when(v, F.col("_f3")),
    })
    return step.drop("_f", "_from", "_to", "_measure", *[f"_f{i}" for i in range(RESULT_FIELD_COUNT)])


def with_host_result_columns(df: DataFrame, line: str) -> DataFrame:
    """Add ``_valid``, ``from_date``, ``to_date``, ``city``, ``country`` and ``matches`` for a
    saved host line ``FROM,TO,(CITY,COUNTRY),MATCHES``."""
    text = F.col(line)
    step = df.withColumn("_ok", F.coalesce(text.rlike(HOST_LINE_PATTERN), F.lit(False)))
    step = step.withColumns({f"_g{i}": F.when(F.col("_ok"), F.regexp_extract(text, HOST_LINE_PATTERN, i))
                             for i in range(1, 10)})

    def either(quoted: int, bare: int) -> Column:
        # Only one of the two groups takes part in a match; the other is empty.
        return F.concat(F.replace(F.col(f"_g{quoted}"), F.lit('""'), F.lit('"')), F.col(f"_g{bare}"))

    step = step.withColumns({
        "_from": real_date(F.concat("_g1", "_g2")),
        "_to": real_date(F.concat("_g3", "_g4")),
        "_matches": F.col("_g9").try_cast("bigint"),
    })
    valid = F.col("_ok") & F.col("_from").isNotNull() & F.col("_to").isNotNull() & F.col("_matches").isNotNull()
    step = step.withColumn("_valid", F.coalesce(valid, F.lit(False)))
    v = F.col("_valid")
    step = step.withColumns({
        "from_date": F.when(v, F.col("_from")),
        "to_date": F.when(v, F.col("_to")),
        "city": F.when(v, either(5, 6)),
        "country": F.when(v, either(7, 8)),
        "matches": F.when(v, F.col("_matches")),
    })
    return step.drop("_ok", "_from", "_to", "_matches", *[f"_g{i}" for i in range(1, 10)])
