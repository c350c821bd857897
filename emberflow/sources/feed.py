"""The landed JSON feed: validation against the incident schema and conversion.

Every landed row holds one JSON record whose scalars arrive as strings. A
record is checked field by field against the 66 declared columns and either
converted to the raw table's types or set aside with a reason:

- ``malformed_json``: the text is not one JSON object;
- ``missing_id``: key ``id`` is absent, null, empty or only white space;
- ``bad_value``: the first key, in raw column order, whose value does not
  convert (``field`` names it).

Each record is parsed once into a map from key to value text, which gives
both the keys a record names and their values; a value's exact JSON type is
looked up (through a VARIANT parse) only when its text is ambiguous -- text
that starts like an object or array, or reads ``true``/``false``. Nearly all
records are plainly right, which a few patterns over all values of a type tell;
only the others are checked value by value. All checks
are built-in expressions, so validation stays in the JVM, and it is a narrow
(map-only) step: copies of a landed row validate identically, and consumers that
need one row per position deduplicate only the few columns they use.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberflow.schema import RAW_COLUMN_NAMES, RAW_TYPES

POSITION = ["run_id", "page_no", "row_no"]

# Accepted text of typed values.
INT_TEXT = r"\A-?[0-9]+\z"
DECIMAL_TEXT = r"\A-?[0-9]+(\.[0-9]{0,4})?\z"
TIMESTAMP_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
BLANK_TEXT = r"(?U)\A\s*\z"
OBJECT_START = r"\A\s*\{"
# Text that a JSON string and a non-string JSON value can share.
AMBIGUOUS_TEXT = r"\A\s*[\[{]|\A(true|false)\z"

# Values that surely convert, for all values of a kind in lines below a first line "0".
_DAY = r"(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31)"
PLAIN_LINES = {
    "int": r"\A0(?:\n-?[0-9]{1,9})*+\z",
    "decimal": r"\A0(?:\n-?[0-9]{1,14}(?:\.[0-9]{0,4})?)*+\z",
    "time": rf"\A0(?:\n(?:19|20)[0-9]{{2}}-{_DAY}T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{{1,6}})?)*+\z",
}
AMBIGUOUS_LINE = r"(?m)^\s*[\[{]|^(?:true|false)$"
POINT_OBJECT = r'"point"\s*:\s*\{'
# Escapes that can put a line break into a value or hide a key, and more than one place that could be the point.
UNUSUAL_RECORD = r'(?s)\\n|\\u00[0-7]|"point".*"point"'

_RECORD_MAP = T.MapType(T.StringType(), T.StringType())
_RECORD_TEXTS = T.StructType([T.StructField(n, T.StringType()) for n in RAW_COLUMN_NAMES])
_VARIANT_MAP = T.MapType(T.StringType(), T.VariantType())
LOSS_TYPE = "decimal(18,4)"
# How the text of each column's type is checked.
_KINDS = {"string": "string", "int": "int", LOSS_TYPE: "decimal", "date": "time", "timestamp_ntz": "time"}
FIELDS = [(n, "object" if n == "point" else _KINDS[t]) for n, t in RAW_TYPES.items()]


def record_map() -> Column:
    """The record as key -> value text (NULL when it is not one JSON object).

    String values are unquoted; other values keep their JSON text.
    """
    alone = F.json_array_length(F.concat(F.lit("["), "record", F.lit("]"))) == 1
    return F.when(F.col("record").rlike(OBJECT_START) & alone,
                  F.from_json("record", _RECORD_MAP, {"allowSingleQuotes": "false"}))


def _is_acceptable(kind: Column, text: Column, name: Column) -> Column:
    """Whether a present value converts to its column, by the kind of the column's type (see ``FIELDS``)."""
    ambiguous = F.schema_of_variant(F.try_element_at(F.from_json("record", _VARIANT_MAP), name))
    not_scalar = ambiguous.startswith("OBJECT") | ambiguous.startswith("ARRAY") | (ambiguous == "BOOLEAN")
    return (
        F.when(kind == "string", F.when(text.rlike(AMBIGUOUS_TEXT), ~not_scalar).otherwise(True))
        .when(kind == "int", text.rlike(INT_TEXT) & text.try_cast("int").isNotNull())
        .when(kind == "decimal", text.rlike(DECIMAL_TEXT) & text.try_cast(LOSS_TYPE).isNotNull())
        .when(kind == "time", text.rlike(TIMESTAMP_TEXT) & text.try_cast("timestamp_ntz").isNotNull())
        .otherwise(text.rlike(OBJECT_START) & ambiguous.startswith("OBJECT"))
    )


def _text(name: str) -> Column:
    """The text of a record's value, from the list of all columns' texts."""
    return F.get("_texts", F.lit(RAW_COLUMN_NAMES.index(name)))


def _plainly_right() -> Column:
    """True only for records whose values all convert; others may do so too."""
    lines = {k: F.concat_ws("\n", F.lit("0"), *[_text(n) for n, kind in FIELDS if kind == k]) for k in ("string", *PLAIN_LINES)}
    return (
        ~F.col("record").rlike(UNUSUAL_RECORD) & (_text("point").isNull() | F.col("record").rlike(POINT_OBJECT))
        & ~lines["string"].rlike(AMBIGUOUS_LINE) & reduce(Column.__and__, [lines[k].rlike(p) for k, p in PLAIN_LINES.items()])
    )


def _value(name: str, dtype: str) -> Column:
    """The record's value for ``name`` in the column's type."""
    text = _text(name)
    if name == "point":
        return F.to_json(F.try_parse_json(text))
    return F.to_date(text.try_cast("timestamp_ntz")) if dtype == "date" else text.try_cast(dtype)


def spread(feed: DataFrame) -> DataFrame:
    """The same landed rows, dealt to as many tasks as run at once where the stored files make fewer.

    Checking a record takes far longer than moving it.
    """
    tasks = feed.sparkSession.sparkContext.defaultParallelism
    return feed if feed.rdd.getNumPartitions() >= tasks else feed.repartition(tasks, *POSITION)


def validate_feed(feed: DataFrame) -> DataFrame:
    """Every landed row, validated and converted.

    Output: position, ``fetched_at``, ``reason`` and ``field`` (both NULL for a
    valid record), the 66 raw columns converted (NULL on invalid records), and
    ``has_<column>`` flags telling whether the record names each key.
    Repeated landings of a position are kept; see ``distinct_positions``. The
    check of a value is stated once and applied to a list of all fields, so its
    code stays small, and only the columns that a consumer reads are converted.
    """
    parsed = feed.select(*POSITION, "fetched_at", "record", record_map().alias("_m"), F.from_json("record", _RECORD_TEXTS).alias("_s"))
    keys = F.map_keys("_m")
    # Of a key named twice the first value counts, which only the map has.
    texts = F.when(F.size(F.array_distinct(keys)) == F.size(keys), F.array(*[F.col(f"_s.{n}") for n in RAW_COLUMN_NAMES])).otherwise(
        F.transform(F.array(*[F.lit(n) for n in RAW_COLUMN_NAMES]), lambda name: F.try_element_at("_m", name)))
    nulls = F.map_keys(F.map_filter("_m", lambda _, text: text.isNull()))
    # Made by a generator, through which Spark pushes no filter that would parse the record again for each value that it names.
    parsed = parsed.select(*POSITION, "fetched_at", "record", F.inline(F.array(F.struct("_m", texts.alias("_texts"), nulls.alias("_nulls")))))
    fields = F.array(*[F.struct(F.lit(n).alias("name"), F.lit(k).alias("kind")) for n, k in FIELDS])

    def unacceptable(field: Column) -> Column:
        text = F.try_element_at("_m", field["name"])
        return text.isNotNull() & ~_is_acceptable(field["kind"], text, field["name"])

    id_text = _text("id")
    first_bad = F.try_element_at(F.filter(fields, unacceptable), F.lit(1))["name"]
    checked = parsed.withColumn("_bad", F.when(~_plainly_right(), first_bad)).withColumn(
        "reason",
        F.when(F.col("_m").isNull(), "malformed_json")
        .when(id_text.isNull() | id_text.rlike(BLANK_TEXT), "missing_id")
        .when(F.col("_bad").isNotNull(), "bad_value"))
    # Bad records name and hold nothing.
    valid = checked.withColumns({c: F.when(F.col("reason").isNull(), F.col(c)) for c in ("_texts", "_nulls")})
    return valid.select(
        *POSITION, "fetched_at", "reason", F.when(F.col("reason") == "bad_value", F.col("_bad")).alias("field"),
        *[_value(n, t).alias(n) for n, t in RAW_TYPES.items()],
        *[F.coalesce(_text(n).isNotNull() | F.array_contains("_nulls", n), F.lit(False)).alias(f"has_{n}") for n in RAW_COLUMN_NAMES],
    )


def distinct_positions(validated: DataFrame, columns: list[str]) -> DataFrame:
    """One row per landed position with the given columns of the validated records."""
    return validated.select(*POSITION, *[c for c in columns if c not in POSITION]).dropDuplicates(POSITION)


def quarantine(validated: DataFrame) -> DataFrame:
    """Records that cannot be loaded, one row per position: (run_id, page_no, row_no, reason, field)."""
    return distinct_positions(validated.where(F.col("reason").isNotNull()), ["reason", "field"])


def valid_records(validated: DataFrame) -> DataFrame:
    """Records that can be loaded, converted, with their position and key flags."""
    return validated.where(F.col("reason").isNull()).drop("reason", "field")


def unknown_fields(feed: DataFrame) -> DataFrame:
    """Keys outside the incident schema per run: (run_id, field, rows).

    Every landed row that parses as a JSON object counts, repeats included.
    """
    known = F.array(*[F.lit(n) for n in RAW_COLUMN_NAMES])
    keys = F.array_distinct(F.json_object_keys(F.col("record")))
    return (
        feed.where(record_map().isNotNull())
        .select("run_id", F.explode(F.array_except(keys, known)).alias("field"))
        .groupBy("run_id", "field")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def read_json_pages(spark, path: str) -> DataFrame:
    """Landed feed pages stored as JSON files, one JSON array of records per page.

    Page files are named ``<run_id>-<page_no>.json``. Each file is one page
    (bounded by the source's page size) and is read whole; its records keep
    their exact JSON text, so they validate exactly like rows of the landed
    table. A page that does not parse is one record, which validation then
    sets aside. Output: the landed-table shape (run_id, page_no, row_no, fetched_at,
    record), with the file's modification time as ``fetched_at``.
    """
    pages = spark.read.option("wholetext", True).text(path).select(
        F.col("value"),
        F.col("_metadata.file_name").alias("_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("fetched_at"),
    )
    name = r"\A([0-9]+)-([0-9]+)\.json\z"
    return pages.select(
        F.regexp_extract("_name", name, 1).cast("bigint").alias("run_id"),
        F.regexp_extract("_name", name, 2).cast("int").alias("page_no"),
        "fetched_at",
        F.posexplode(F.coalesce(F.from_json("value", "array<string>"), F.array("value"))).alias("row_no", "record"),
    ).select("run_id", "page_no", F.col("row_no").cast("int"), "fetched_at", "record")


def _duck_field_ok(name: str, dtype: str) -> str:
    """DuckDB condition: the present, non-null value of ``name`` converts to its column type."""
    path = f"'$.\"{name}\"'"
    kind = f"json_type(record, {path})"
    text = f"json_extract_string(record, {path})"
    if name == "point":
        return f"{kind} = 'OBJECT'"
    if dtype == "string":
        return f"{kind} NOT IN ('OBJECT', 'ARRAY', 'BOOLEAN')"
    if dtype == "int":
        return f"(regexp_full_match({text}, '-?[0-9]+') AND TRY_CAST({text} AS INTEGER) IS NOT NULL)"
    if dtype.startswith("decimal"):
        return f"(regexp_full_match({text}, '-?[0-9]+(\\.[0-9]{{0,4}})?') AND TRY_CAST({text} AS DECIMAL(18,4)) IS NOT NULL)"
    return (f"(regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?')"
            f" AND TRY_CAST(replace({text}, 'T', ' ') AS TIMESTAMP) IS NOT NULL)")


def _duck_reason_sql() -> str:
    present = "json_type(record, '$.\"{n}\"') NOT IN ('NULL')"
    first_bad = " ".join(
        f"WHEN {present.format(n=n)} AND NOT {_duck_field_ok(n, t)} THEN '{n}'" for n, t in RAW_TYPES.items()
    )
    id_text = "json_extract_string(record, '$.id')"
    return f"""
SELECT run_id, page_no, row_no, fetched_at, record,
       CASE WHEN NOT coalesce(json_valid(record), false) OR json_type(record) <> 'OBJECT' THEN 'malformed_json'
            WHEN {id_text} IS NULL OR regexp_full_match({id_text}, '\\s*') THEN 'missing_id'
            WHEN (CASE {first_bad} END) IS NOT NULL THEN 'bad_value' END AS reason,
       CASE WHEN coalesce(json_valid(record), false) AND json_type(record) = 'OBJECT'
            THEN (CASE {first_bad} END) END AS first_bad
FROM (SELECT DISTINCT run_id, page_no, row_no, fetched_at, record FROM incident_feed)
"""


# DuckDB SQL: each distinct landed position with its validation reason (NULL when valid).
FEED_REASONS_SQL = _duck_reason_sql()

# DuckDB SQL of the quarantine over a view named incident_feed.
FEED_QUARANTINE_SQL = f"""
SELECT run_id, page_no, row_no, reason, CASE WHEN reason = 'bad_value' THEN first_bad END AS field
FROM ({FEED_REASONS_SQL}) WHERE reason IS NOT NULL
"""

# DuckDB SQL of keys outside the incident schema per run.
FEED_UNKNOWN_FIELDS_SQL = f"""
WITH k AS (SELECT run_id, unnest(list_distinct(json_keys(record))) AS field FROM incident_feed
           WHERE coalesce(json_valid(record), false) AND json_type(record) = 'OBJECT')
SELECT run_id, field, count(*) AS rows FROM k
WHERE field NOT IN ({', '.join(repr(n) for n in RAW_COLUMN_NAMES)}) GROUP BY run_id, field
"""
