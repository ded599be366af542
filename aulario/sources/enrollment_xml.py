"""Enrollment XML parser, with a fallback for plain text that has one value per line."""

from collections.abc import Sequence
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aulario.functions.text import strip
from aulario.operators.columns import with_column_evaluated_once
from aulario.schemas import ENROLLMENT_FIELDS
from aulario.sources import verdicts

ROW_TAG = "matricula"
XML_ROUTE = "xml"
LINE_ROUTE = "lines"

_LINE_BREAK_PATTERN = r"[\n\x0b\f\r\x1c-\x1e\x85\x{2028}\x{2029}]"

# A plain-text record: an alphanumeric id, a four-digit year, a status and a shift.
_LINE_BLOCK_PATTERN = r"(?md)^[A-Za-z0-9]++\n\p{Nd}{4}\n.++\n.++"


def read_xml(content: Column, row_tag: str, fields: Sequence[str]) -> Column:
    """Parse binary ``content`` as XML, ignoring invalid UTF-8 bytes.

    Returns a struct whose ``records`` holds the text of ``fields`` for each ``row_tag`` element below the
    root. If there are none or the XML is malformed, ``records`` is null and ``text`` holds the content.

    This uses a Python UDF because Spark's XML functions either fail the job on a malformed file or
    return the records before the error. The helpers are nested so they are serialized with the task.
    """
    result_type = pa.struct(
        {"records": pa.list_(pa.list_(pa.string())), "text": pa.string()}
    )

    def parse_file(data: bytes) -> dict:
        text = data.decode("utf-8", "ignore")
        try:
            root = ElementTree.fromstring(text)
        except ElementTree.ParseError:
            root = ()
        elements = (element for child in root for element in child.iter(row_tag))
        records = [
            [element.findtext(field, "") for field in fields] for element in elements
        ]
        return {"records": records} if records else {"text": text}

    @F.arrow_udf("struct<records:array<array<string>>,text:string>")
    def parse_batch(files: pa.Array) -> pa.Array:
        return pa.array([parse_file(file.as_py()) for file in files], result_type)

    return parse_batch(content)


def parse_line_blocks(text: Column) -> Column:
    """Extract four-line records from ``text``, skipping blank and unmatched lines."""
    lines = F.array_remove(F.transform(F.split(text, _LINE_BREAK_PATTERN), strip), "")
    blocks = F.regexp_extract_all(
        F.array_join(lines, "\n"), F.lit(_LINE_BLOCK_PATTERN), 0
    )
    return F.transform(blocks, lambda block: F.split(block, "\n"))


def parse(files_df: DataFrame) -> DataFrame:
    """Return one row per enrollment file, with its validation status and XML or plain-text records."""
    parsed_xml = read_xml(F.col("contenido").cast("binary"), ROW_TAG, ENROLLMENT_FIELDS)
    xml_records = F.col("_xml.records")
    records = F.col("_found")
    parsed_df = with_column_evaluated_once(
        files_df.withColumn("_xml", parsed_xml),
        "_found",
        F.coalesce(xml_records, parse_line_blocks(F.col("_xml.text"))),
    )
    return verdicts.validate_files(
        parsed_df,
        records,
        (
            F.size(records) == 0,
            verdicts.UNREADABLE,
            "no record, neither as XML nor line by line",
        ),
        accepted=F.when(xml_records.isNotNull(), verdicts.OK).otherwise(
            verdicts.RECOVERED
        ),
    ).drop("_xml", "_found")


def expand(parsed_df: DataFrame) -> DataFrame:
    """Explode to one row per record, with the parser used in ``route``. Missing child elements become ``''``."""
    verdict = F.col("verdict")
    route = F.when(verdict == verdicts.OK, XML_ROUTE).when(
        verdict == verdicts.RECOVERED, LINE_ROUTE
    )
    return verdicts.explode_records(parsed_df).select(
        *verdicts.FILE_COLUMNS,
        "record_no",
        route.alias("route"),
        *(
            F.col("record")[index].alias(name)
            for index, name in enumerate(ENROLLMENT_FIELDS)
        ),
    )
