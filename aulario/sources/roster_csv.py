"""Reader for CSV roster files, each with its own header. All values are read as strings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aulario.operators.columns import with_column_evaluated_once
from aulario.schemas import ROSTER_FIELDS
from aulario.sources import verdicts

# Missing-value markers exported by spreadsheets and statistical software.
MISSING_MARKERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# A quote is special only at the start of a field. The patterns never backtrack, so matching takes
# linear time and constant stack space for any file size.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))(?:[^,\r\n]++|\r(?!\n))*+'
_LINE_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)\r?\n"
_QUOTED_FIELD_PATTERN = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"(.*)'


def _unquote(field: Column) -> Column:
    quoted_content, suffix = (
        F.regexp_extract(field, _QUOTED_FIELD_PATTERN, group) for group in (1, 2)
    )
    unquoted = F.concat(F.replace(quoted_content, F.lit('""'), F.lit('"')), suffix)
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def _split_fields(line: Column) -> Column:
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def parse_csv_lines(content: Column) -> Column:
    """Parse CSV text into an array of fields per non-empty line, or null if a quote is unterminated."""
    text = F.concat(F.regexp_replace(content, r"\A\x{FEFF}", ""), F.lit("\n"))
    lines = F.array_remove(
        F.regexp_extract_all(text, F.lit(rf"\G{_LINE_PATTERN}"), 1), ""
    )
    return F.when(
        text.rlike(rf"\A(?:{_LINE_PATTERN})*+\z"), F.transform(lines, _split_fields)
    )


def parse(files_df: DataFrame) -> DataFrame:
    """Return one row per roster file with its verdict, header (``columns``) and records."""
    lines, header = F.col("_lines"), F.col("columns")
    lines_df = with_column_evaluated_once(
        files_df, "_lines", parse_csv_lines(F.col("contenido").cast("string"))
    )
    max_field_count = F.array_max(F.transform(lines, lambda fields: F.size(fields)))
    return verdicts.validate_files(
        lines_df.withColumn("columns", F.coalesce(F.get(lines, 0), F.array())),
        F.slice(lines, 2, F.size(lines)),
        verdicts.invalid_encoding_rule(),
        (lines.isNull(), verdicts.MALFORMED, "a quote is left open"),
        (
            max_field_count > F.size(header),
            verdicts.MALFORMED,
            "a record has more fields than the header",
        ),
        (
            ~F.array_contains(header, "id_alumno"),
            verdicts.MISSING_COLUMN,
            "no column id_alumno",
        ),
    ).drop("_lines")


def _place(name: Column | str) -> Column:
    """Return the zero-based index of the first occurrence of ``name`` in the header, or -1 if absent."""
    return F.array_position("columns", name).cast("int") - 1


def _extra_places() -> Column:
    """Map each column name outside ``ROSTER_FIELDS`` to its header index."""
    names = F.array_distinct("columns")
    # Looking up every name is quadratic, so do it only when the header has duplicates.
    indices = F.when(
        F.size(names) < F.size("columns"), F.transform(names, _place)
    ).otherwise(F.transform(names, lambda _, index: index))
    return F.map_filter(
        F.map_from_arrays(names, indices), lambda name, _: ~name.isin(*ROSTER_FIELDS)
    )


def expand(parsed_df: DataFrame) -> DataFrame:
    """Explode files into record rows, with ``''`` for missing values and unknown columns in the ``extras`` map."""

    def get_field_value(index: Column) -> Column:
        field = F.get("record", index)
        return F.when(~field.isin(*MISSING_MARKERS), field).otherwise("")

    index_columns = {
        "_places": F.struct(*(_place(name).alias(name) for name in ROSTER_FIELDS)),
        "_extra_places": F.when(verdicts.is_usable(), _extra_places()),
    }
    return verdicts.explode_records(parsed_df.withColumns(index_columns)).select(
        *verdicts.FILE_COLUMNS,
        "record_no",
        *(
            get_field_value(F.col("_places")[name]).alias(name)
            for name in ROSTER_FIELDS
        ),
        F.transform_values(
            "_extra_places", lambda _, index: get_field_value(index)
        ).alias("extras"),
    )
