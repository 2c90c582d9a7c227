"""Loading extracts into the store's model tables.

Each loader collapses re-sent copies, tags every distinct row with the model
rules it breaks, writes the clean rows to the model table and the rejected
rows, with every rule they break, to a quarantine table.  The tagged rows are
persisted once so that both writes and the summary reuse one computation; if
an executor is lost Spark recomputes the lost partitions from the inputs.

Rules that relate rows to each other (repeated keys, shared alternate keys,
missing parents) are computed with partial-aggregated counts or anti-joins
and joined back; nothing gathers a key's rows in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens import model
from storelens.functions.columns import in_list_ignoring_case, key_text
from storelens.operators.settle import settle
from storelens.operators.versions import latest_version
from storelens.sources.extracts import MISFITS, fitted

RULES = "rules"
COPIES = "_copies"


# --- rule helpers --------------------------------------------------------

def _cmp(df: DataFrame, column: str) -> Column:
    return F.lower(F.col(column)) if dict(df.dtypes)[column] == "string" else F.col(column)


def flag_repeated(df: DataFrame, key: Sequence[str], flag: str,
                  ignore_case: bool = False) -> DataFrame:
    """Add boolean ``flag``: the key is held by more than one row of ``df``.

    With ``ignore_case`` text key parts compare ignoring letter case, and keys
    with a null part are exempt.
    """
    if not ignore_case:
        # A null-safe join leaves null keys in both of its sides, so that Spark sees that they
        # start from the same rows and shuffles those once.  Null keys never count as repeated.
        held = df.groupBy(*[F.col(k).alias(f"_{k}{flag}") for k in key]).count().filter(F.col("count") > 1)
        same = [F.col(k).eqNullSafe(F.col(f"_{k}{flag}")) for k in key]
        repeated = F.col("count").isNotNull() & ~any_null(key)
        return df.join(held, reduce(lambda a, b: a & b, same), "left").withColumn(flag, repeated).drop(
            "count", *[f"_{k}{flag}" for k in key])
    tmp = [f"_k{i}_{flag}" for i in range(len(key))]
    out = df.select("*", *[_cmp(df, c).alias(t) for c, t in zip(key, tmp)])
    held = out.filter(reduce(lambda a, b: a & b, [F.col(t).isNotNull() for t in tmp])).groupBy(
        *tmp).count().filter(F.col("count") > 1).select(*tmp, F.lit(True).alias(flag))
    return out.join(held, tmp, "left").drop(*tmp).withColumn(
        flag, F.coalesce(F.col(flag), F.lit(False)))


def flag_shared(df: DataFrame, columns: Sequence[str], owner: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: the (case-insensitive) value of ``columns`` is also
    held by a row with a different ``owner`` value.  Null values are exempt."""
    tmp = [f"_s{i}_{flag}" for i in range(len(columns))]
    keyed = df.select(*[_cmp(df, c).alias(t) for c, t in zip(columns, tmp)], owner).filter(
        reduce(lambda a, b: a & b, [F.col(t).isNotNull() for t in tmp]))
    shared = keyed.groupBy(*tmp).agg(F.min(owner).alias("_lo"), F.max(owner).alias("_hi")).filter(
        F.col("_lo") != F.col("_hi")).select(*tmp, F.lit(True).alias(flag))
    out = df.select("*", *[_cmp(df, c).alias(t) for c, t in zip(columns, tmp)])
    return out.join(shared, tmp, "left").drop(*tmp).withColumn(
        flag, F.coalesce(F.col(flag), F.lit(False)))


def flag_missing_parent(df: DataFrame, column: str, parent: DataFrame, parent_column: str,
                        flag: str) -> DataFrame:
    """Add boolean ``flag``: non-null ``column`` matches no ``parent_column`` value.

    The parent keys are de-duplicated first so the left join keeps one row per
    child row; adaptive execution broadcasts them when their measured size is
    small and otherwise shuffles both sides.
    """
    text = dict(df.dtypes)[column] == "string"
    ref = f"_r_{flag}"
    keys = parent.select(
        (F.lower(parent_column) if text else F.col(parent_column)).alias(ref)
    ).filter(F.col(ref).isNotNull()).distinct().withColumn(f"_p_{flag}", F.lit(True))
    out = df.withColumn(ref, F.lower(column) if text else F.col(column))
    out = out.join(keys, ref, "left")
    missing = F.col(column).isNotNull() & F.col(f"_p_{flag}").isNull()
    return out.withColumn(flag, missing).drop(ref, f"_p_{flag}")


def too_long(df: DataFrame, lengths: Mapping[str, int]) -> Column:
    conds = [F.coalesce(F.char_length(c) > n, F.lit(False))
             for c, n in lengths.items() if c in df.columns]
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def any_null(columns: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def tag_rules(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Add ``rules``: the names of the rules whose condition holds for the row, and
    ``type:<column>`` for each text that didn't fit its column."""
    arr = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules])
    broken = F.filter(arr, lambda x: x.isNotNull())
    if MISFITS in df.columns:
        types = F.transform(MISFITS, lambda m: F.concat(F.lit("type:"), m.column))
        broken = F.concat(F.coalesce(types, F.array().cast("array<string>")), broken)
    return df.withColumn(RULES, broken)


def distinct_with_copies(df: DataFrame) -> DataFrame:
    """Exact repeated rows collapsed to one, with the number of copies."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(COPIES))


# --- writing -------------------------------------------------------------

def write_outcome(tagged: DataFrame, columns: Sequence[str], table_path: str,
                  quarantine_path: str, table_name: str, key: Sequence[str]) -> None:
    """Write clean rows to the model table and rejected rows to quarantine."""
    clean = tagged.filter(F.size(RULES) == 0).select(*columns)
    clean.write.mode("overwrite").parquet(table_path)
    rejected = tagged.filter(F.size(RULES) > 0).select(
        F.lit(table_name).alias("table_name"),
        key_text(list(key), dict(tagged.dtypes)).alias("row_key"),
        F.to_json(F.struct(*columns, *[c for c in [MISFITS] if c in tagged.columns])).alias("row"),
        F.col(RULES).alias("rules"),
    )
    rejected.write.mode("overwrite").parquet(quarantine_path)


def load_summary(tagged: DataFrame) -> DataFrame:
    """One row: rows_read, distinct_rows, rows_loaded, rows_quarantined."""
    return tagged.agg(
        F.coalesce(F.sum(COPIES), F.lit(0)).cast("bigint").alias("rows_read"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count(F.when(F.size(RULES) == 0, 1)).alias("rows_loaded"),
        F.count(F.when(F.size(RULES) > 0, 1)).alias("rows_quarantined"),
    )


def _finish(tagged: DataFrame, table: str, out: str) -> DataFrame:
    columns = model.SCHEMAS[table].fieldNames()
    tagged = tagged.persist(StorageLevel.MEMORY_AND_DISK)
    name = model.MODEL_NAME.get(table, table)
    write_outcome(tagged, columns, f"{out}/{name}", f"{out}/quarantine/{name}", name,
                  model.PRIMARY_KEY[table])
    # The summary is one row; it is taken before the tagged rows are released.
    summary = load_summary(tagged)
    result = tagged.sparkSession.createDataFrame(summary.collect(), summary.schema)
    tagged.unpersist()
    return result


# --- loaders -------------------------------------------------------------

def canonical_spelling(column: str, values: Sequence[str]) -> Column:
    """The list's spelling of a value matched ignoring letter case."""
    expr = F.col(column)
    for v in values:
        expr = F.when(F.lower(F.col(column)) == v.lower(), F.lit(v)).otherwise(expr)
    return expr


def tag_customers(customers: DataFrame, locations: DataFrame) -> DataFrame:
    df = distinct_with_copies(customers)
    df = flag_repeated(df, ["customer_id"], "_dup")
    df = flag_shared(df, ["telephone"], "customer_id", "_tel")
    df = flag_shared(df, ["email"], "customer_id", "_mail")
    df = flag_missing_parent(df, "postal_code", locations, "postal_code", "_loc")
    lengths = {c: model.TEXT_LENGTH[c] for c in
               ["first_name", "last_name", "telephone", "email", "address", "postal_code"]}
    return tag_rules(df, [
        ("primary_key", F.col("_dup")),
        ("not_null", any_null(["customer_id", "first_name", "last_name", "telephone", "email"])),
        ("unique:telephone", F.col("_tel")),
        ("unique:email", F.col("_mail")),
        ("length", too_long(df, lengths)),
        ("foreign_key:postal_code", F.col("_loc")),
    ])


def load_customers(customers: DataFrame, locations: DataFrame, out: str) -> DataFrame:
    """Load customers; returns the one-row load summary."""
    return _finish(tag_customers(customers, locations), "customers", out)


def tag_orders(orders: DataFrame, customers: DataFrame, employees: DataFrame) -> DataFrame:
    df = distinct_with_copies(orders)
    df = flag_repeated(df, ["order_id"], "_dup")
    df = flag_missing_parent(df, "customer_id", customers, "customer_id", "_cust")
    df = flag_missing_parent(df, "employee_id", employees, "employee_id", "_emp")
    required = [c for c in model.SCHEMAS["customer_orders"].fieldNames() if c != "updated_at"]
    statuses = [v.lower() for v in model.ORDER_STATUSES]
    df = tag_rules(df, [
        ("not_null", any_null(required)),
        ("primary_key", F.col("_dup")),
        ("foreign_key:current_status", ~F.lower("current_status").isin(statuses)),
        ("foreign_key:customer_id", F.col("_cust")),
        ("foreign_key:employee_id", F.col("_emp")),
    ])
    return df.withColumn("current_status",
                         canonical_spelling("current_status", model.ORDER_STATUSES))


def load_orders(orders: DataFrame, customers: DataFrame, employees: DataFrame,
                out: str) -> DataFrame:
    """Load order headers; the status takes the list's spelling."""
    return _finish(tag_orders(orders, customers, employees), "customer_orders", out)


def tag_orderitems(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    df = distinct_with_copies(lines)
    df = flag_repeated(df, ["orderitem_id"], "_dup")
    df = flag_missing_parent(df, "order_id", orders, "order_id", "_ord")
    df = flag_missing_parent(df, "product_id", products, "product_id", "_prod")
    first = df.filter(F.col("order_id").isNotNull() & F.col("product_id").isNotNull()).groupBy(
        "order_id", "product_id").agg(F.min("orderitem_id").alias("_first"))
    df = df.join(first, ["order_id", "product_id"], "left")
    return tag_rules(df, [
        ("not_null", any_null(model.SCHEMAS["orderitems"].fieldNames())),
        ("primary_key", F.col("_dup")),
        ("foreign_key:order_id", F.col("_ord")),
        ("foreign_key:product_id", F.col("_prod")),
        ("unique:order_id,product_id", F.col("orderitem_id") > F.col("_first")),
    ])


def load_orderitems(lines: DataFrame, orders: DataFrame, products: DataFrame,
                    out: str) -> DataFrame:
    """Load order lines; of two lines for one product and order the first is kept."""
    return _finish(tag_orderitems(lines, orders, products), "orderitems", out)


def tag_returns(returns: DataFrame, orders: DataFrame, warehouses: DataFrame) -> DataFrame:
    df = distinct_with_copies(returns)
    df = flag_repeated(df, ["return_id"], "_dup")
    df = flag_missing_parent(df, "order_id", orders, "order_id", "_ord")
    df = flag_missing_parent(df, "warehouse_id", warehouses, "warehouse_id", "_wh")
    first = df.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.min("return_id").alias("_first"))
    df = df.join(first, "order_id", "left")
    statuses = [v.lower() for v in model.RETURN_STATUSES]
    return tag_rules(df, [
        ("not_null", any_null(["return_id", "order_id", "warehouse_id", "created_at",
                               "return_status"])),
        ("primary_key", F.col("_dup")),
        ("foreign_key:return_status", ~F.lower("return_status").isin(statuses)),
        ("foreign_key:order_id", F.col("_ord")),
        ("foreign_key:warehouse_id", F.col("_wh")),
        ("unique:order_id", F.col("return_id") > F.col("_first")),
    ])


def load_returns(returns: DataFrame, orders: DataFrame, warehouses: DataFrame,
                 out: str) -> DataFrame:
    """Load return headers; at most one return per order (the smallest id) is kept."""
    return _finish(tag_returns(returns, orders, warehouses), "order_returns", out)


# Reference tables in load order (parents first) with their rules.
REFERENCE_TABLES = ["locations", "prod_department", "warehouses", "teams", "employees",
                    "products"]
_REFERENCE_ALT_KEYS = {
    "prod_department": [["department_name"]],
    "warehouses": [["warehouse_name"]],
    "teams": [["team_name"]],
    "employees": [["telephone"], ["email"]],
}
_REFERENCE_PARENTS = {
    "warehouses": [("postal_code", "locations", "postal_code")],
    "teams": [("postal_code", "locations", "postal_code"),
              ("warehouse_id", "warehouses", "warehouse_id")],
    "employees": [("team_id", "teams", "team_id"), ("postal_code", "locations", "postal_code")],
    "products": [("department_id", "prod_department", "department_id")],
}
_REFERENCE_ENUMS = {"locations": ("state", model.STATES), "teams": ("team_type", model.TEAM_TYPES)}


def tag_reference_table(name: str, df: DataFrame, loaded: Mapping[str, DataFrame]) -> DataFrame:
    """Tag one reference table's rows; references must point at loaded parents."""
    first = df.columns[0]
    df = flag_repeated(df, [first], "_dup", ignore_case=True)
    rules = [
        ("not_null", any_null(model.required_columns(name))),
        ("primary_key", F.col("_dup")),
    ]
    for i, cols in enumerate(_REFERENCE_ALT_KEYS.get(name, [])):
        df = flag_repeated(df, cols, f"_alt{i}", ignore_case=True)
        rules.append(("unique:" + ",".join(cols), F.col(f"_alt{i}")))
    if name in _REFERENCE_ENUMS:
        column, values = _REFERENCE_ENUMS[name]
        rules.append(("enum:" + column, ~F.lower(column).isin([v.lower() for v in values])))
    rules.append(("length", too_long(df, dict(model.bounded_text_columns(name)))))
    for i, (column, parent, key) in enumerate(_REFERENCE_PARENTS.get(name, [])):
        df = flag_missing_parent(df, column, loaded[parent], key, f"_ref{i}")
        rules.append(("foreign_key:" + column, F.col(f"_ref{i}")))
    return tag_rules(df, rules).withColumn(COPIES, F.lit(1))


def load_reference_tables(tables: Mapping[str, DataFrame], out: str) -> DataFrame:
    """Load the six reference tables, parents first, so rejection cascades.

    Returns one row per table with rows_read, rows_loaded and rows_quarantined.
    """
    spark = next(iter(tables.values())).sparkSession
    loaded: dict[str, DataFrame] = {}
    summaries = []
    for name in REFERENCE_TABLES:
        tagged = tag_reference_table(name, tables[name], loaded).persist(
            StorageLevel.MEMORY_AND_DISK)
        columns = model.SCHEMAS[name].fieldNames()
        write_outcome(tagged, columns, f"{out}/{name}", f"{out}/quarantine/{name}", name,
                      model.PRIMARY_KEY[name])
        loaded[name] = spark.read.parquet(f"{out}/{name}")
        summaries.append(tagged.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("rows_read"),
            F.count(F.when(F.size(RULES) == 0, 1)).alias("rows_loaded"),
            F.count(F.when(F.size(RULES) > 0, 1)).alias("rows_quarantined"),
        ).collect()[0])
        tagged.unpersist()
    return spark.createDataFrame(
        summaries,
        "table_name string, rows_read bigint, rows_loaded bigint, rows_quarantined bigint")


# Every table of the store, parents before children.
LOAD_ORDER = REFERENCE_TABLES + ["customers", "customer_orders", "orderitems", "shipments", "order_returns",
                                 "returnitems", "inventory", "payments", "reviews"]


def tag_by_model(name: str, rows: DataFrame, loaded: Mapping[str, DataFrame],
                 more: Sequence[tuple[str, Column]] = ()) -> DataFrame:
    """Tag distinct ``rows`` with the rules that the model declares for table ``name``.

    ``more`` holds further (rule, condition) pairs.
    """
    df = flag_repeated(rows, model.PRIMARY_KEY[name], "_dup")
    rules = [("not_null", any_null(model.required_columns(name))), ("primary_key", F.col("_dup")),
             ("length", too_long(df, dict(model.bounded_text_columns(name)))), *more]
    rules += [(f"foreign_key:{column}", ~in_list_ignoring_case(column, values))
              for table, column, values in model.STATUS_REFERENCES if table == name]
    for child, column, parent, key in model.FOREIGN_KEYS:
        if child == name:
            df = flag_missing_parent(df, column, loaded[parent], key, f"_ref_{column}")
            rules.append((f"foreign_key:{column}", F.col(f"_ref_{column}")))
    return tag_rules(df, rules)


def tag_returnitems(return_lines: DataFrame, lines: DataFrame, loaded: Mapping[str, DataFrame]) -> DataFrame:
    """Return lines; none may give back more than its order line, of all ``lines``, sold."""
    sold = lines.groupBy("orderitem_id").agg(F.max("quantity").alias("_sold"))
    return tag_by_model("returnitems", return_lines.distinct().join(sold, "orderitem_id", "left"), loaded,
                        [("return_quantity", F.col("quantity") > F.col("_sold"))])


def tag_reviews(reviews: DataFrame, loaded: Mapping[str, DataFrame]) -> DataFrame:
    """Reviews; of a customer's otherwise valid ones of a product the first is kept."""
    df = tag_by_model("reviews", reviews.distinct(), loaded,
                      [("rating", ~F.col("rating").between(1, 5))])
    key = ["customer_id", "product_id"]
    first = df.where(F.size(RULES) == 0).groupBy(*key).agg(F.min("review_id").alias("_first"))
    later = (F.size(RULES) == 0) & (F.col("review_id") > F.col("_first"))
    return df.join(first, key, "left").withColumn(
        RULES, F.when(later, F.array(F.lit("unique:customer_id,product_id"))).otherwise(F.col(RULES)))


def tag_store_table(name: str, tables: Mapping[str, DataFrame], loaded: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct rows of table ``name`` with the rules they break, given its loaded parents."""
    rows = tables[name]
    if name in REFERENCE_TABLES:
        return tag_reference_table(name, rows.distinct(), loaded)
    if name == "customers":
        return tag_customers(rows, loaded["locations"])
    if name == "customer_orders":
        return tag_orders(rows, loaded["customers"], loaded["employees"])
    if name == "orderitems":
        return tag_orderitems(rows, loaded["customer_orders"], loaded["products"])
    if name == "order_returns":
        return tag_returns(rows, loaded["customer_orders"], loaded["warehouses"])
    if name == "returnitems":
        return tag_returnitems(rows, tables["orderitems"], loaded)
    if name == "reviews":
        return tag_reviews(rows, loaded)
    if name == "shipments":
        return tag_by_model(name, latest_version(rows, ["shipment_id"], "updated_at"), loaded)
    return tag_by_model(name, rows.distinct(), loaded)


def load_store(tables: Mapping[str, DataFrame], out: str) -> DataFrame:
    """Load all fifteen tables, parents first, so that the model tables keep every rule.

    A row whose parent was rejected is rejected too.  Returns one row per model
    table with rows_read (copies included), rows_loaded and rows_quarantined.
    """
    spark = tables["locations"].sparkSession
    loaded: dict[str, DataFrame] = {}
    summaries = []
    for name in LOAD_ORDER:
        columns = model.SCHEMAS[name].fieldNames()
        table = model.MODEL_NAME.get(name, name)
        tagged = tag_store_table(name, tables, loaded)
        tagged = settle(tagged.select(*columns, *[c for c in [MISFITS] if c in tagged.columns], RULES),
                        f"tagged-{table}")
        write_outcome(tagged, columns, f"{out}/{table}", f"{out}/quarantine/{table}", table,
                      model.PRIMARY_KEY[name])
        loaded[name] = spark.read.schema(model.SCHEMAS[name]).parquet(f"{out}/{table}")
        summaries.append(tagged.agg(
            F.lit(table).alias("table_name"), tables[name].agg(F.count(F.lit(1))).scalar().alias("rows_read"),
            F.count_if(F.size(RULES) == 0).alias("rows_loaded"),
            F.count_if(F.size(RULES) > 0).alias("rows_quarantined")))
    return reduce(DataFrame.unionByName, summaries)


def load_payments(payments: DataFrame, orders: DataFrame, out: str) -> DataFrame:
    """Load payments; returns the count and amount of loaded payments per status.

    The status takes the list's spelling.  An order may have several payments.
    """
    df = flag_repeated(payments.distinct(), ["payment_id"], "_dup")
    df = flag_missing_parent(df, "order_id", orders, "order_id", "_ord")
    tagged = tag_rules(df, [
        ("not_null", any_null(model.required_columns("payments"))),
        ("primary_key", F.col("_dup")),
        ("length", F.char_length("payment_method") > model.TEXT_LENGTH["payment_method"]),
        ("foreign_key:current_status", ~in_list_ignoring_case("current_status", model.PAYMENT_STATUSES)),
        ("foreign_key:order_id", F.col("_ord")),
    ])
    columns = model.SCHEMAS["payments"].fieldNames()
    tagged = settle(tagged.select(*columns, *[c for c in [MISFITS] if c in tagged.columns], RULES),
                    "tagged-payments").withColumn(
        "current_status", canonical_spelling("current_status", model.PAYMENT_STATUSES))
    write_outcome(tagged, columns, f"{out}/payments", f"{out}/quarantine/payments", "payments",
                  ["payment_id"])
    loaded = payments.sparkSession.read.schema(model.SCHEMAS["payments"]).parquet(f"{out}/payments")
    return loaded.groupBy("current_status").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount").cast("decimal(38,2)").alias("amount"),
    )


def load_texts(tables: Mapping[str, DataFrame], out: str) -> DataFrame:
    """Load extracts that arrive as text into typed model tables below ``out``.

    Exact repeated rows collapse.  A row is loaded if all its texts fit their
    column's type; others go whole, as text, to ``out/quarantine``.  Returns a row
    for each text that didn't fit: table_name, row_key, column_name, raw_value.
    """
    found = []
    for name, rows in tables.items():
        texts = rows.distinct().withColumn("_row", F.struct(*rows.columns))
        both = settle(fitted(texts, name, keep=["_row"]), f"texts-{name}")
        target = model.MODEL_NAME.get(name, name)
        fits = F.size(MISFITS) <= 0
        both.where(fits).drop("_row", MISFITS).write.mode("overwrite").parquet(f"{out}/{target}")
        wrong = both.where(~fits)
        wrong.select("_row.*").write.mode("overwrite").parquet(f"{out}/quarantine/{target}")
        found.append(wrong.select(
            F.lit(name).alias("table_name"), F.col(f"_row.{rows.columns[0]}").cast("string").alias("row_key"),
            F.inline(MISFITS).alias("column_name", "raw_value")))
    return reduce(DataFrame.unionByName, found)


def merge_shipments(stored: DataFrame | None, feed: DataFrame) -> DataFrame:
    """Current shipments after merging a feed of versions into the stored table.

    The newest version (greatest updated_at) of each shipment wins, whether it
    was stored or arrives now, so the result depends neither on arrival order
    nor on how the feed is split; merging the same feed again changes nothing.
    """
    columns = model.SCHEMAS["shipments"].fieldNames()
    versions = feed.select(*columns)
    if stored is not None:
        versions = stored.select(*columns).unionByName(versions)
    return latest_version(versions, ["shipment_id"], "updated_at")


def conform(df: DataFrame, table: str, defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Conform rows that omit columns or give them in other types to ``table``'s schema.

    An omitted column takes its declared default (or null); a column that is
    present keeps its value, null included, and is cast to the model's type.
    Date text becomes that date at midnight.  Casts are ANSI: a value that
    does not fit raises instead of silently becoming null.
    """
    defaults = dict(MODEL_DEFAULTS.get(table, {}), **(defaults or {}))
    cols = []
    for field in model.SCHEMAS[table].fields:
        if field.name in df.columns:
            c = F.col(field.name)
            if field.dataType.typeName() == "timestamp_ntz" and dict(df.dtypes)[field.name] == "string":
                c = F.to_timestamp_ntz(c)
            elif (field.dataType.typeName() in ("integer", "long")
                  and dict(df.dtypes)[field.name] in ("string", "double", "float")
                  or dict(df.dtypes)[field.name].startswith("decimal")
                  and field.dataType.typeName() in ("integer", "long")):
                # Fractional input rounds half up to the integral type.
                c = F.round(c.cast("decimal(38,6)"))
            cols.append(c.cast(field.dataType).alias(field.name))
        elif field.name in defaults:
            cols.append(F.lit(defaults[field.name]).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


# Declared column defaults of the model.
MODEL_DEFAULTS: dict[str, dict[str, object]] = {"inventory": {"quantity_on_hand": 0}}
