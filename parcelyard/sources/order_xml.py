"""Writer and parser for ``web_orders`` XML.

Spark's XML writer requires one row per order, and its reader returns the complete orders from a
truncated file, which must not count as delivered. Tasks therefore write batches from sorted XML
fragments and read them with a strict parser, one file at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from io import StringIO
from typing import IO
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from parcelyard.sources.arrow_batches import limit_arrow_batch_size
from parcelyard.sources.file_tasks import Folder
from parcelyard.sources.named_files import spread, write_files
from parcelyard.sources.tables import has_small_inputs
from parcelyard.sources.xml_stream import XML_PARSE_ERRORS, web_orders

BATCH_KEY = ("folder", "file_name")
XML_ENVELOPE = (
    '<?xml version="1.0" encoding="UTF-8"?>\n<web_orders>\n',
    "</web_orders>\n",
)

# The file and position of each order in a batch.
MANIFEST_SCHEMA = "file_name string, order_position int, order_id string"
# Matches the part files of a batch. Group 1 captures the batch name.
PART_FILE_PATTERN = r"\A(.+)-part[0-9]+\.xml\z"

# The XPath of each supported field, relative to its web_order element.
ORDER_PATHS = {
    "order_id": "order/order_id",
    "order_date": "order/order_date",
    "grand_total_inc": "order/grand_total_inc",
    "email_address": "customer/email_address",
    "delivery_country_name": "customer/delivery_country_name",
}

# Flush parsed orders to Spark once this many are buffered. Checked only at the end of each file.
MAX_ORDERS_IN_MEMORY = 500


def write_order_batch(
    fragments_df: DataFrame, folder: Folder, batch_name: str, num_files: int
) -> None:
    """Hash-partition orders into up to ``num_files`` files, visible only once all are complete."""
    assigned_df = fragments_df.withColumn(
        "file_name", _part_file_name(batch_name, num_files)
    )
    lines_df = assigned_df.withColumn("content", F.concat("xml", F.lit("\n")))
    write_files(
        lines_df, folder, "order_id", "section", "line_id", envelope=XML_ENVELOPE
    )


def build_batch_manifest(
    orders: DataFrame, batch_name: str, num_files: int
) -> DataFrame:
    """Return the file and position that ``write_order_batch`` gives each distinct ``order_id``."""
    position = F.row_number().over(Window.partitionBy("file_name").orderBy("order_id"))
    return (
        orders.select(
            _part_file_name(batch_name, num_files).alias("file_name"), "order_id"
        )
        .transform(spread)
        .distinct()
        .select("file_name", position.alias("order_position"), "order_id")
    )


def _part_file_name(batch_name: str, num_files: int) -> Column:
    part_number = F.pmod(F.xxhash64("order_id"), max(num_files, 1))
    return F.concat(
        F.lit(f"{batch_name}-part"), part_number.cast("string"), F.lit(".xml")
    )


def parse_batches(
    batches_df: DataFrame,
    fields: Sequence[str] = (),
    product_fields: Sequence[str] = (),
) -> DataFrame:
    """Parse ``xml_text`` into one row per order, with the requested fields as untrimmed strings.

    The output always includes ``order_id`` and ``product_count``. A file that has no orders or is
    unreadable (``is_readable`` is false) yields a single row with a null ``order_position``.
    Repeated input rows are deduplicated.
    """
    files_df = batches_df.select(
        *BATCH_KEY, "written_at", F.col("xml_text").alias("source")
    )
    if has_small_inputs(batches_df):
        # Repartition: XML compresses so well that a single-task scan holds work for many tasks.
        files_df = spread(files_df)
    parsed_df = _parse(
        limit_arrow_batch_size(files_df), StringIO, fields, product_fields
    )
    return parsed_df.dropDuplicates([*BATCH_KEY, "order_position"])


def parse_files(
    files_df: DataFrame,
    folder: Folder,
    fields: Sequence[str] = (),
    product_fields: Sequence[str] = (),
    **predicates: Callable[[str], bool],
) -> DataFrame:
    """Like ``parse_batches``, but for the named files in a folder. Missing files yield no rows.

    File names must be unique. Each file is read by the task whose partition contains its name.
    That task also evaluates ``predicates`` on the name, adding one boolean column per predicate.
    """
    sources_df = files_df.select("file_name", F.col("file_name").alias("source"))
    return _parse(sources_df, folder.open, fields, product_fields, **predicates)


def parse_listed_files(
    files_df: DataFrame,
    folders: Mapping[str, Folder],
    fields: Sequence[str] = (),
    product_fields: Sequence[str] = (),
) -> DataFrame:
    """Like ``parse_files``, but locate files by ``folder`` and ``on_disk``; keep input columns."""
    sources_df = spread(files_df).withColumn("source", F.array("folder", "on_disk"))
    return _parse(
        sources_df,
        lambda source: folders[source[0]].open(source[1]),
        fields,
        product_fields,
    )


def _parse(
    files_df: DataFrame,
    open_source: Callable[..., IO],
    fields: Sequence[str],
    product_fields: Sequence[str],
    **predicates: Callable[[str], bool],
) -> DataFrame:
    field_paths = {name: ORDER_PATHS[name] for name in ("order_id", *fields)}
    added_fields = [
        *[(name, pa.bool_()) for name in (*predicates, "is_readable")],
        ("order_position", pa.int32()),
        *[(name, pa.string()) for name in field_paths],
        ("product_count", pa.int64()),
    ]
    if product_fields:
        product_type = pa.struct([(name, pa.string()) for name in product_fields])
        added_fields.append(("products", pa.list_(product_type)))
    output_schema = pa.schema(
        [*to_arrow_schema(files_df.drop("source").schema), *added_fields]
    )

    def parse_order(order: ElementTree.Element) -> dict:
        products = [
            {name: product.findtext(name, "") for name in product_fields}
            for product in order.iterfind("products/product")
        ]
        field_values = {
            name: order.findtext(path, "") for name, path in field_paths.items()
        }
        return {**field_values, "product_count": len(products), "products": products}

    def parse_file(source: str | None) -> list[dict] | None:
        with open_source(source) as stream:
            orders = enumerate(web_orders(stream, product_fields), 1)
            try:
                return [
                    {"order_position": position, **parse_order(order)}
                    for position, order in orders
                ]
            except XML_PARSE_ERRORS:
                return None

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            for i in range(len(batch)):
                (file_row,) = batch.slice(i, 1).to_pylist()
                try:
                    orders = parse_file(file_row.pop("source"))
                except FileNotFoundError:
                    continue
                file_row["is_readable"] = orders is not None
                file_row |= {
                    name: predicate(file_row["file_name"])
                    for name, predicate in predicates.items()
                }
                rows += [file_row | order for order in orders or [{}]]
                if len(rows) >= MAX_ORDERS_IN_MEMORY:
                    yield pa.RecordBatch.from_pylist(rows, output_schema)
                    rows = []
        yield pa.RecordBatch.from_pylist(rows, output_schema)

    return files_df.mapInArrow(
        parse_partition, from_arrow_schema(output_schema, prefer_timestamp_ntz=True)
    )
