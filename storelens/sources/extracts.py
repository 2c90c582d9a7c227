"""Reading the store's extracts.

An extract folder holds one Parquet file (or folder) per table, named after
the table.  ``Extracts`` hands out lazy DataFrames cast to the model's types,
so a report that touches three columns reads only those three from storage
and keeps the scan's pushed filters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.model import SCHEMAS
from storelens.operators.dedup import one_per_key, one_per_row
from storelens.operators.versions import latest_version


# Texts of a row that don't fit their column's type, where they are kept.
MISFITS = "_misfits"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``, cast to the model's column types.

    Columns the model knows are cast to their declared types (a no-op when the
    extract already has them); unknown tables are returned as stored.
    """
    return typed(spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet"), name)


def typed(df: DataFrame, name: str) -> DataFrame:
    """``df`` cast to the column types that the model declares for table ``name``."""
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    cols = []
    stored = dict(df.dtypes)
    for field in schema.fields:
        if field.name not in stored:
            continue
        if stored[field.name] == field.dataType.simpleString():
            cols.append(F.col(field.name))
        else:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def fitted(df: DataFrame, name: str, keep: Sequence[str] = ()) -> DataFrame:
    """``df`` in the model's types for table ``name``, without ever failing on a value.

    A value that doesn't fit its column's type becomes null, and ``MISFITS`` lists it
    as (column, text); that list is null or empty if all fit.  A decimal fits if it
    loses no digit.  Null fits.  ``keep`` names further columns to keep as they are.
    """
    types, stored, wrong = SCHEMAS[name], dict(df.dtypes), []
    columns = []
    for field in types.fields:
        if field.name not in stored:
            continue
        text, wanted = F.col(field.name), field.dataType.simpleString()
        value = text
        if stored[field.name] != wanted:
            value = text.try_cast(wanted)
            if wanted.startswith("decimal"):
                value = F.when(value == text.try_cast("decimal(38,18)"), value)
            wrong.append(F.when(text.isNotNull() & value.isNull(), F.struct(
                F.lit(field.name).alias("column"), text.cast("string").alias("text"))))
        columns.append(value.alias(field.name))
    found = F.filter(F.array(*wrong), lambda w: w.isNotNull()) if wrong else F.lit(None)
    return df.select(*columns, *keep, found.cast("array<struct<column:string,text:string>>").alias(MISFITS))


class Extracts:
    """Lazy access to the extract tables in one folder.

    Raw tables are returned as given (re-sent copies included).  The
    ``orders()``, ``lines()`` ... helpers collapse re-sent copies, one row per
    key, which is what every report starts from.
    """

    def __init__(self, spark: SparkSession, folder: str, namespace: str | None = None,
                 keep_misfits: bool = False):
        """With ``namespace``, tables are read from that catalog namespace, so a view
        over them shows rows that arrive later.  With ``keep_misfits``, values that
        don't fit their type are listed (see ``fitted``) instead of ending the job."""
        self.keep_misfits = keep_misfits
        self.spark = spark
        self.namespace = namespace
        self.folder = folder.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        if name not in self._cache:
            stored = self.spark.table(f"{self.namespace}.{name}") if self.namespace else \
                self.spark.read.parquet(f"{self.folder}/{name}.parquet")
            wanted = {f.name: f.dataType.simpleString() for f in SCHEMAS[name].fields} if name in SCHEMAS else {}
            converts = any(wanted.get(c, t) != t for c, t in stored.dtypes)
            self._cache[name] = fitted(stored, name) if self.keep_misfits and converts else typed(stored, name)
        return self._cache[name]

    __getitem__ = raw

    def orders(self) -> DataFrame:
        """Order headers as given, re-sent copies included.

        Plans collapse copies themselves after filtering and projecting the
        columns they need: with only fixed-width columns left, the collapse
        runs as a hash aggregate rather than a sort.
        """
        return self.raw("customer_orders")

    # One row per key: re-sent rows of these extracts are exact copies.
    def lines(self) -> DataFrame:
        # Copies collapse map-side before the shuffle, so even a line re-sent
        # a huge number of times costs one row per task in the exchange.
        return one_per_key(self.raw("orderitems"), ["orderitem_id"])

    def customers(self) -> DataFrame:
        return one_per_key(self.raw("customers"), ["customer_id"])

    def returns(self) -> DataFrame:
        return one_per_key(self.raw("order_returns"), ["return_id"])

    def return_lines(self) -> DataFrame:
        return one_per_row(self.raw("returnitems"), ["return_id", "orderitem_id"])

    def stock(self) -> DataFrame:
        return one_per_key(self.raw("inventory"), ["product_id", "warehouse_id"])

    def shipment_versions(self) -> DataFrame:
        return self.raw("shipments")

    def current_shipments(self, *columns: str) -> DataFrame:
        """Each shipment's current version (greatest updated_at).

        Name the ``columns`` a report needs to keep the scan narrow; by
        default all seven are returned.
        """
        return latest_version(self.raw("shipments"), ["shipment_id"], "updated_at",
                              ["shipment_id", *columns] if columns else None)

    def employees(self) -> DataFrame:
        return self.raw("employees")

    def teams(self) -> DataFrame:
        return self.raw("teams")

    def products(self) -> DataFrame:
        return self.raw("products")

    def departments(self) -> DataFrame:
        return self.raw("prod_department")

    def warehouses(self) -> DataFrame:
        return self.raw("warehouses")

    def locations(self) -> DataFrame:
        return self.raw("locations")
