"""Declared schemas of the raw quality feeds and the consumed products.

Every feed is read with its declared column names and types; a missing column
or a different type fails the job before any data is scanned (the check only
compares Parquet footers with the declaration).  Extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, D, DT, TS, I = (
    T.StringType(),
    T.LongType(),
    T.DoubleType(),
    T.DateType(),
    T.TimestampNTZType(),
    T.IntegerType(),
)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw SAP quality feeds: inspection lots, usage decisions, inspection results,
# notifications, defect items, defect catalog, characteristic master, and the
# effective-dated specification history.
FEED_SCHEMAS: dict[str, T.StructType] = {
    "sap_qals": _schema(
        ("prueflos", S), ("matnr", S), ("werks", S), ("losmenge", L), ("art", S),
        ("entstehdat", S), ("aufnr", S), ("glchangetime", S),
    ),
    "sap_qave": _schema(
        ("prueflos", S), ("vcode", S), ("vmenge", L), ("vdatum", S), ("glchangetime", S),
    ),
    "sap_qamr": _schema(
        ("prueflos", S), ("merknr", S), ("mittelwert", D), ("sollwert", D),
        ("toleranzun", D), ("toleranzob", D), ("glchangetime", S),
    ),
    "sap_qmel": _schema(
        ("qmnum", S), ("prueflos", S), ("aufnr", S), ("qmart", S), ("erdat", S),
        ("glchangetime", S),
    ),
    "sap_qmfe": _schema(
        ("qmnum", S), ("fenum", L), ("fecod", S), ("fegrp", S), ("anzfehler", L),
        ("glchangetime", S),
    ),
    "sap_qpct": _schema(("codegruppe", S), ("code", S), ("kurztext", S), ("glchangetime", S)),
    "qm_characteristic": _schema(
        ("merknr", S), ("kurztext", S), ("sollwert", D), ("toleranzun", D), ("toleranzob", D),
        ("unit", S), ("glchangetime", S),
    ),
    "qm_characteristic_history": _schema(
        ("merknr", S), ("version", L), ("valid_from", DT), ("valid_to", DT), ("sollwert", D),
        ("toleranzun", D), ("toleranzob", D), ("unit", S),
    ),
}

# Products consumed from other domains and shared reference tables.
CONSUMED_SCHEMAS: dict[str, T.StructType] = {
    "production_order": _schema(
        ("production_order_number", S), ("material_number", S), ("product_family", S),
        ("plant", S), ("creation_date", DT), ("order_quantity", L), ("last_changed", TS),
    ),
    "calendar_day": _schema(
        ("date_day", DT), ("calendar_year", I), ("calendar_month", I), ("iso_year", I),
        ("iso_week", I), ("year_month", S),
    ),
    "feed_schema_log": _schema(
        ("feed_name", S), ("load_date", DT), ("column_name", S), ("data_type", S),
        ("ordinal_position", I),
    ),
}

ALL_SCHEMAS = {**FEED_SCHEMAS, **CONSUMED_SCHEMAS}

# Business key of each raw feed (used for staging and key counts).
FEED_KEYS: dict[str, tuple[str, ...]] = {
    "sap_qals": ("prueflos",),
    "sap_qave": ("prueflos",),
    "sap_qamr": ("prueflos", "merknr"),
    "sap_qmel": ("qmnum",),
    "sap_qmfe": ("qmnum", "fenum"),
    "sap_qpct": ("codegruppe", "code"),
    "qm_characteristic": ("merknr",),
    "qm_characteristic_history": ("merknr", "version"),
}

CHANGE_COLUMN = "glchangetime"


class SchemaMismatch(ValueError):
    """A feed does not carry its declared columns and types."""


def schema_violations(actual: T.StructType, declared: T.StructType) -> list[str]:
    """Human-readable differences between a feed's schema and its declaration."""
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(
                f"column {f.name} is {have[f.name].simpleString()}, "
                f"declared {f.dataType.simpleString()}"
            )
    return problems


def conform(df: DataFrame, name: str) -> DataFrame:
    """Validate ``df`` against the declared schema of ``name`` and project it."""
    declared = ALL_SCHEMAS[name]
    problems = schema_violations(df.schema, declared)
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[f.name for f in declared.fields])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of ``tables_dir`` and check it against its declaration."""
    return conform(spark.read.parquet(table_path(tables_dir, name)), name)


def load_feed(spark: SparkSession, path: str, name: str, fmt: str = "csv") -> DataFrame:
    """Load a feed delivered as headed CSV (or another format) with its declared schema.

    No type inference.  CSV columns are found by their header, in any order.
    A missing column is refused, and a value that does not fit its type fails
    the job that reads it.
    """
    if fmt != "csv":
        return conform(spark.read.schema(ALL_SCHEMAS[name]).format(fmt).load(path), name)
    declared = {f.name: f for f in ALL_SCHEMAS[name].fields}
    header = spark.read.option("header", True).csv(path).columns
    delivered = T.StructType([declared.get(c, T.StructField(c, T.StringType())) for c in header])
    reader = spark.read.schema(delivered).options(header=True, enforceSchema=False, mode="FAILFAST")
    return conform(reader.csv(path), name)


class Sources:
    """Lazily read, schema-checked inputs of one delivery folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.tables_dir, name)
        return self._cache[name]

    def replace(self, **frames: DataFrame) -> "Sources":
        """A copy whose named inputs are replaced (e.g. a feed cut at a load boundary)."""
        other = Sources(self.spark, self.tables_dir)
        other._cache = dict(self._cache)
        for name, df in frames.items():
            other._cache[name] = conform(df, name)
        return other
