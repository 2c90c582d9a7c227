"""Integrity checks over the store's tables.

Parquet tables enforce no keys or constraints, so each model rule is a
distributed job that returns its violations as rows of one shape:
``(table_name, rule, row_key, detail)``.  ``row_key`` is the row's key as
text (parts joined by '|', times to the microsecond).  Checks take a mapping
of table name to DataFrame and check every table of the mapping that a rule
applies to.

Every check is a filter, an aggregate or an anti-join; none gathers a group
of rows in one task.  Repeated keys are found with a partial-aggregated
count, and the members of a repeated group are found by joining the repeated
keys back (a hot key is split by adaptive skew handling) instead of a window.
Rows that break a rule are few, so each check collapses re-sent copies once,
over the union of its offending rows, rather than once per table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens import model
from storelens.functions.columns import key_text

VIOLATION_COLUMNS = ["table_name", "rule", "row_key", "detail"]


def _union(frames: list[DataFrame], spark_like: DataFrame | None = None) -> DataFrame:
    frames = [f for f in frames if f is not None]
    if not frames:
        if spark_like is None:
            raise ValueError("no tables to check")
        return empty_violations(spark_like)
    return reduce(lambda a, b: a.unionByName(b), frames)


def empty_violations(like: DataFrame) -> DataFrame:
    spark = like.sparkSession
    return spark.createDataFrame([], "table_name string, rule string, row_key string, detail string")


def row_key(df: DataFrame, table: str) -> Column:
    """The row's key as text: its primary key parts joined by '|'."""
    return key_text(model.PRIMARY_KEY[table], dict(df.dtypes))


def _q(name: str) -> str:
    """A column name quoted for a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def _lit(text: str) -> str:
    """A string literal for a SQL expression."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _names_where_sql(conditions: list[tuple[str, str]]) -> Column:
    """Array of the names whose SQL condition holds, as one expression.

    Row rules cover many columns; one SQL expression per rule set keeps plan
    construction to a single call instead of one per column.
    """
    cases = ", ".join(f"CASE WHEN {cond} THEN {_lit(name)} END" for name, cond in conditions)
    return F.expr(f"filter(array({cases}), x -> x IS NOT NULL)")


def _any(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, cols)


def _all(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, cols)


def _is_text(df: DataFrame, column: str) -> bool:
    return dict(df.dtypes)[column] == "string"


def comparable(text: str | Column, collation: str | None = None) -> Column:
    """Text in the form that keys, references and value lists are compared in.

    By default letter case doesn't count.  ``collation`` names another of Spark's
    collations: ``UNICODE_CI_AI`` ignores accents too, ``UTF8_BINARY`` nothing.
    """
    column = F.col(text) if isinstance(text, str) else text
    return F.collate(column, collation) if collation else F.lower(column)


def outside(column: str, values: Sequence[str], collation: str | None = None) -> Column:
    """Whether a text is in none of ``values``; null is not outside."""
    return ~comparable(column, collation).isin([comparable(F.lit(v), collation) for v in values])


def _comparable(df: DataFrame, column: str, collation: str | None = None) -> Column:
    return comparable(column, collation) if _is_text(df, column) else F.col(column)


# --- required columns ----------------------------------------------------

def not_null(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per distinct row and required column holding null.

    Each table is scanned once; only offending rows go on, and copies are
    collapsed once over the union of all tables, in a single shuffle.
    """
    frames = []
    for name, df in tables.items():
        required = [c for c in model.required_columns(name) if c in df.columns]
        if not required:
            continue
        conds = [(c, f"{_q(c)} IS NULL") for c in required]
        flagged = df.filter(F.expr(" OR ".join(cond for _, cond in conds)))
        frames.append(flagged.select(
            F.lit(name).alias("table_name"),
            F.lit("not_null").alias("rule"),
            row_key(df, name).alias("row_key"),
            F.explode(_names_where_sql(conds)).alias("detail"),
        ))
    return _union(frames, next(iter(tables.values()))).distinct()


# --- primary keys --------------------------------------------------------

def primary_key(tables: Mapping[str, DataFrame], collation: str | None = None) -> DataFrame:
    """Key values held by two or more rows (with the row count), and null keys.

    Text keys are compared as stored, or by ``collation``; of a repeated key's
    spellings the first is shown.
    """
    frames = []
    for name, df in tables.items():
        key = model.PRIMARY_KEY[name]
        types = dict(df.dtypes)
        complete = _all([F.col(k).isNotNull() for k in key])
        whole = df.filter(complete)
        if collation and any(_is_text(df, k) for k in key):
            alike = [_comparable(df, k, collation).alias(f"_{k}") for k in key]
            repeated = whole.groupBy(*alike).agg(
                *[F.min(k).alias(k) for k in key], F.count(F.lit(1)).alias("count"))
        else:
            repeated = whole.groupBy(*key).count()
        repeated = repeated.filter(F.col("count") >= 2)
        frames.append(repeated.select(
            F.lit(name).alias("table_name"),
            F.lit("primary_key").alias("rule"),
            key_text(key, types).alias("row_key"),
            F.col("count").cast("string").alias("detail"),
        ))
        frames.append(df.filter(~complete).select(
            F.lit(name).alias("table_name"),
            F.lit("primary_key").alias("rule"),
            key_text(key, types).alias("row_key"),
            F.lit("null").alias("detail"),
        ))
    return _union(frames, next(iter(tables.values())))


# --- alternate keys ------------------------------------------------------

def unique(tables: Mapping[str, DataFrame], collation: str | None = None) -> DataFrame:
    """Rows whose alternate key value is shared with a row of another primary key.

    Text compares as ``comparable`` says; keys with a null part are exempt.  A
    key value is shared when its smallest and largest first-column values
    differ, found with one partial-aggregated pass and no per-group lists;
    every member of a shared group is then flagged, and copies collapse once
    over the union.
    """
    frames = []
    for name, columns in model.UNIQUE_KEYS:
        if name not in tables:
            continue
        df = tables[name]
        first = df.columns[0]
        rows = df.filter(_all([F.col(c).isNotNull() for c in columns + [first]]))
        kcols = [f"_k{i}" for i in range(len(columns))]
        keyed = rows.select(first, *columns,
                            *[_comparable(rows, c, collation).alias(k) for c, k in zip(columns, kcols)])
        shared = keyed.groupBy(*kcols).agg(
            F.min(first).alias("_lo"), F.max(first).alias("_hi")
        ).filter(F.col("_lo") != F.col("_hi")).select(*kcols)
        members = keyed.join(shared, kcols, "left_semi")
        frames.append(members.select(
            F.lit(name).alias("table_name"),
            F.lit("unique:" + ",".join(columns)).alias("rule"),
            F.col(first).cast("string").alias("row_key"),
            F.concat_ws("|", *[F.col(c).cast("string") for c in columns]).alias("detail"),
        ))
    return _union(frames, next(iter(tables.values()))).distinct()


# --- references ----------------------------------------------------------

def orphans(child: DataFrame, child_table: str, column: str, parent: DataFrame,
            parent_column: str) -> DataFrame:
    """Child rows whose non-null ``column`` matches no ``parent_column`` value.

    Duplicates on the parent side do not change an anti-join, so it is only projected.
    """
    text = _is_text(child, column)
    keyed = child.filter(F.col(column).isNotNull()).select(
        row_key(child, child_table).alias("row_key"),
        F.col(column).cast("string").alias("detail"),
        (F.lower(column) if text else F.col(column)).alias("_ref"),
    )
    parents = parent.select(
        (F.lower(parent_column) if text else F.col(parent_column)).alias("_ref")
    ).filter(F.col("_ref").isNotNull())
    return keyed.join(parents, "_ref", "left_anti").select("row_key", "detail")


def _references(tables: Mapping[str, DataFrame], child: str, collation: str | None,
                with_key: bool) -> DataFrame | None:
    """All references of the rows of ``child``, one below the other: the number of the
    parent table, and the value as ``id`` or, in comparable form, as ``text``.

    ``with_key`` adds the table's own keys as ``known`` values; without it each
    reference comes with the row's key, its column and its spelling.
    """
    df, numbers = tables[child], {name: k for k, name in enumerate(model.SCHEMAS)}
    links = [(column, parent, False) for c, column, parent, _ in model.FOREIGN_KEYS
             if c == child and parent in tables and column in df.columns]
    if with_key:
        links += [(key, child, True) for key in sorted({k for *_, p, k in model.FOREIGN_KEYS if p == child})]
    if not links:
        return None
    refs = []
    for column, parent, known in links:
        is_text, name = _is_text(df, column), _q(column)
        same = f"collate({{}}, '{collation}')" if collation else "lower({})"
        fields = [f"{numbers[parent]} AS parent", f"{'0L' if is_text else f'bigint({name})'} AS id",
                  f"{same.format(name if is_text else _lit(''))} AS text"]
        fields += [f"{str(known).lower()} AS known"] if with_key else [
            f"{_lit(column)} AS column", f"string({name}) AS spelling"]
        refs.append(f"CASE WHEN {name} IS NOT NULL THEN struct({', '.join(fields)}) END")
    kept = [] if with_key else model.PRIMARY_KEY[child]
    return df.select(*kept, F.expr(f"explode(array({', '.join(refs)})) AS _ref")).where(
        "_ref IS NOT NULL").select(*kept, "_ref.*")


def _table_references(tables: Mapping[str, DataFrame], collation: str | None = None) -> DataFrame:
    """References without a parent row, in two scans of each table.

    The first scan lists every table's references and own keys together.  One
    aggregate over the distinct values, combined before the shuffle, so that a hot
    key costs a row per task, leaves those that no row has as its key.  The second
    scan finds the rows that use them.  The missing keys have a shuffle to
    themselves: its size tells adaptive execution that they are few, and it then
    broadcasts them.
    """
    where = ["parent", "id", "text"]
    listed = [r for name in tables if (r := _references(tables, name, collation, True)) is not None]
    if not listed:
        return empty_violations(next(iter(tables.values())))
    missing = _union(listed).groupBy(*where).agg(F.max("known").alias("known")).where(
        "not known").select(*where).repartition(*where)
    rows = [refs.select(F.lit(child).alias("table_name"), row_key(tables[child], child).alias("row_key"),
                        *where, "column", "spelling")
            for child in tables if (refs := _references(tables, child, collation, False)) is not None]
    if not rows:
        return empty_violations(next(iter(tables.values())))
    # An inner join, as Spark would copy a semi-join into every part of the union.
    return _union(rows).join(missing, where).select(
        "table_name", F.concat(F.lit("foreign_key:"), "column").alias("rule"), "row_key",
        F.col("spelling").alias("detail")).distinct()


def foreign_key(tables: Mapping[str, DataFrame], collation: str | None = None) -> DataFrame:
    """Non-null references, status values included, that have no parent row.

    Copies of a child row collapse once over the union of all references.
    """
    frames = [_table_references(tables, collation)]
    for child, column, values in model.STATUS_REFERENCES:
        if child not in tables:
            continue
        df = tables[child]
        frames.append(df.filter(outside(column, values, collation)).select(
            F.lit(child).alias("table_name"),
            F.lit("foreign_key:" + column).alias("rule"),
            row_key(df, child).alias("row_key"),
            F.col(column).alias("detail"),
        ).distinct())
    return _union(frames)


# --- value lists, ranges and lengths -------------------------------------

def enum(tables: Mapping[str, DataFrame], collation: str | None = None) -> DataFrame:
    """Values outside a fixed list, compared as ``comparable`` says; null passes."""
    frames = []
    for name, column, values in model.ENUMS:
        if name not in tables:
            continue
        df = tables[name]
        frames.append(df.filter(outside(column, values, collation)).select(
            F.lit(name).alias("table_name"),
            F.lit("enum:" + column).alias("rule"),
            F.col(df.columns[0]).cast("string").alias("row_key"),
            F.col(column).alias("detail"),
        ))
    return _union(frames, next(iter(tables.values())))


def rating_range(reviews: DataFrame, low: int = 1, high: int = 5) -> DataFrame:
    """Reviews whose rating lies outside ``low``..``high``; a null rating passes."""
    bad = reviews.filter(~F.col("rating").between(low, high))
    return bad.select(
        F.lit("reviews").alias("table_name"),
        F.lit("rating_range").alias("rule"),
        F.col("review_id").cast("string").alias("row_key"),
        F.col("rating").cast("string").alias("detail"),
    )


def type_bounds(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Text values longer than the declared length, counted in code points."""
    frames = []
    for name, df in tables.items():
        if name not in model.SCHEMAS:
            continue
        bounded = [(c, n) for c, n in model.bounded_text_columns(name) if c in df.columns]
        if not bounded:
            continue
        conds = [(c, f"char_length({_q(c)}) > {n}") for c, n in bounded]
        flagged = df.filter(F.expr(" OR ".join(cond for _, cond in conds)))
        frames.append(flagged.select(
            F.lit(name).alias("table_name"),
            F.lit("length").alias("rule"),
            row_key(df, name).alias("row_key"),
            F.explode(_names_where_sql(conds)).alias("detail"),
        ))
    return _union(frames, next(iter(tables.values()))).distinct()


# --- return quantities ---------------------------------------------------

def return_quantity(return_lines: DataFrame, lines: DataFrame) -> DataFrame:
    """Return lines whose quantity is strictly above the ordered quantity.

    Each return line is compared alone (several returns of one line are not
    added up), and a line of another order is compared all the same.
    """
    ordered = lines.select("orderitem_id", F.col("quantity").alias("ordered_quantity"))
    return return_lines.select("return_id", "orderitem_id", "quantity").join(
        ordered, "orderitem_id"
    ).filter(F.col("quantity") > F.col("ordered_quantity")).select(
        "return_id", "orderitem_id", "quantity", "ordered_quantity"
    )


def return_quantity_violations(return_lines: DataFrame, lines: DataFrame) -> DataFrame:
    over = return_quantity(return_lines, lines)
    return over.select(
        F.lit("returnitems").alias("table_name"),
        F.lit("return_quantity").alias("rule"),
        F.concat_ws("|", F.col("return_id").cast("string"),
                    F.col("orderitem_id").cast("string")).alias("row_key"),
        F.concat_ws(">", F.col("quantity").cast("string"),
                    F.col("ordered_quantity").cast("string")).alias("detail"),
    )


def row_rules(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The rules a row breaks on its own, all found in one scan per table.

    Required columns, value lists, text lengths and status lists need no
    other row, so each table is read once and every offending row emits an
    array of (rule, detail) pairs.  The result equals the union of those
    checks' rows; copies collapse once at the end.
    """
    statuses = {(t, c): v for t, c, v in model.STATUS_REFERENCES}
    enums = {(t, c): v for t, c, v in model.ENUMS}
    frames = []
    for name, df in tables.items():
        if name not in model.SCHEMAS:
            continue
        pairs = []
        for c in model.required_columns(name):
            if c in df.columns:
                pairs.append((f"{_q(c)} IS NULL", "not_null", _lit(c)))
        for (t, c), values in enums.items():
            if t == name and c in df.columns:
                lst = ", ".join(_lit(v.lower()) for v in values)
                pairs.append((f"{_q(c)} IS NOT NULL AND lower({_q(c)}) NOT IN ({lst})",
                              "enum:" + c, _q(c)))
        if name != "orderitems":
            for c, n in model.bounded_text_columns(name):
                if c in df.columns:
                    pairs.append((f"coalesce(char_length({_q(c)}) > {n}, false)", "length", _lit(c)))
        for (t, c), values in statuses.items():
            if t == name and c in df.columns:
                lst = ", ".join(_lit(v.lower()) for v in values)
                pairs.append((f"{_q(c)} IS NOT NULL AND lower({_q(c)}) NOT IN ({lst})",
                              "foreign_key:" + c, _q(c)))
        if not pairs:
            continue
        cases = ", ".join(
            f"CASE WHEN {cond} THEN named_struct('rule', {_lit(rule)}, 'detail', "
            f"CAST({detail} AS STRING)) END" for cond, rule, detail in pairs)
        hits = F.expr(f"filter(array({cases}), x -> x IS NOT NULL)")
        enum_key = F.col(df.columns[0]).cast("string")
        flagged = df.select(row_key(df, name).alias("row_key"), enum_key.alias("_first"),
                            hits.alias("_hits")).filter(F.size("_hits") > 0)
        exploded = flagged.select("row_key", "_first", F.explode("_hits").alias("_h"))
        frames.append(exploded.select(
            F.lit(name).alias("table_name"), F.col("_h.rule").alias("rule"),
            # Value-list violations are keyed by the first column alone.
            F.when(F.col("_h.rule").startswith("enum:"), F.col("_first"))
            .otherwise(F.col("row_key")).alias("row_key"),
            F.col("_h.detail").alias("detail")))
    return _union(frames, next(iter(tables.values()))).distinct()


def validate(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every check over the given tables, as one violations table.

    Nothing is de-duplicated across checks.  Rules about a single row share
    one scan per table (``row_rules``); keys, alternate keys and references
    each need their own aggregate or anti-join.  The return quantity check
    needs one row per return line and per order line, so re-sent copies are
    collapsed first.
    """
    refs = {n: t for n, t in tables.items()}
    parts = [row_rules(tables), primary_key(tables), unique(tables),
             _table_references(refs)]
    if "returnitems" in tables and "orderitems" in tables:
        parts.append(return_quantity_violations(
            tables["returnitems"].dropDuplicates(["return_id", "orderitem_id"]),
            tables["orderitems"].dropDuplicates(["orderitem_id"]),
        ))
    return _union(parts)


# --- quarantine closure --------------------------------------------------

# References followed by the quarantine closure: (child, column, parent, parent key).
CLOSURE_REFERENCES = [
    ("customer_orders", "customer_id", "customers", "customer_id"),
    ("customer_orders", "employee_id", "employees", "employee_id"),
    ("orderitems", "order_id", "customer_orders", "order_id"),
    ("orderitems", "product_id", "products", "product_id"),
    ("shipments", "order_id", "customer_orders", "order_id"),
    ("shipments", "warehouse_id", "warehouses", "warehouse_id"),
    ("order_returns", "order_id", "customer_orders", "order_id"),
    ("order_returns", "warehouse_id", "warehouses", "warehouse_id"),
    ("returnitems", "return_id", "order_returns", "return_id"),
    ("returnitems", "orderitem_id", "orderitems", "orderitem_id"),
]


def quarantine_closure(tables: Mapping[str, DataFrame],
                       references: Sequence[tuple[str, str, str, str]] = CLOSURE_REFERENCES
                       ) -> DataFrame:
    """Rows to quarantine because a reference is missing or points only at
    quarantined rows, repeated until no row changes.

    Each table's rows are taken once; a parent key counts as valid when at
    least one of its rows is valid.  Every round re-derives each child's state
    from its parents' current states and is cut from its lineage with a
    reliable checkpoint (in the cluster's checkpoint folder); the loop stops
    when a round changes no row, so it takes as many rounds as the longest chain
    of references.  Only keys and references are read.

    Returns ``(table_name, row_key, reason)`` with reason 'orphan' or
    'cascade' ('orphan' wins when both apply).
    """
    children = []
    for child, *_ in references:
        if child not in children:
            children.append(child)
    used = {name: {*model.PRIMARY_KEY[name]} for name in tables}
    for child, column, parent, key in references:
        used.setdefault(child, set()).add(column)
        used.setdefault(parent, set()).add(key)
    rows = {name: df.select(*[c for c in df.columns if c in used[name]]).distinct()
            for name, df in tables.items()}
    # state per child table: row key, the referenced values and an invalid reason.
    state: dict[str, DataFrame] = {}

    def parent_status(parent: str, key: str) -> DataFrame:
        if parent in state:
            s = state[parent]
            return s.groupBy(F.col(key).alias("_ref")).agg(
                F.max(F.col("reason").isNull().cast("int")).alias("_valid"))
        return rows[parent].select(F.col(key).alias("_ref"), F.lit(1).alias("_valid"))

    previous = None
    while True:
        for child in children:
            if child not in rows:
                continue
            df = rows[child]
            refs = [(c, p, k) for ch, c, p, k in references if ch == child and p in rows]
            ref_cols = sorted({c for c, _, _ in refs})
            own_key = [k for k in model.PRIMARY_KEY[child] if k not in ref_cols]
            cur = df.select(row_key(df, child).alias("row_key"), *own_key, *ref_cols)
            flags = []
            for i, (column, parent, key) in enumerate(refs):
                status = parent_status(parent, key).withColumnRenamed("_valid", f"_v{i}")
                cur = cur.join(status.withColumnRenamed("_ref", column), column, "left")
                present = F.col(column).isNull() | F.col(f"_v{i}").isNotNull()
                flags.append((~present, F.col(f"_v{i}") == 0))
            orphan = _any([o for o, _ in flags])
            cascade = _any([F.coalesce(c, F.lit(False)) for _, c in flags])
            reason = F.when(orphan, "orphan").when(cascade, "cascade")
            state[child] = cur.select(
                "row_key", *own_key, *ref_cols, reason.alias("reason")
            ).checkpoint()
        reasons = _union([s.select("reason") for s in state.values()])
        signature = tuple(reasons.agg(
            F.count("reason"), F.count(F.when(F.col("reason") == "cascade", 1))
        ).first())
        if signature == previous:
            break
        previous = signature
    frames = [
        s.filter(F.col("reason").isNotNull()).select(
            F.lit(name).alias("table_name"), "row_key", "reason")
        for name, s in state.items()
    ]
    return _union(frames).distinct()
