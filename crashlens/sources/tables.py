"""The crash tables: names, column types, readers and the query wrapper.

A crash-records feed delivers one header table (``crashes``) and six child
tables keyed by ``CRASH_ID``. Label columns hold the feed's text codes;
sentinels such as ``NA`` and ``UNKNOWN`` are ordinary strings and are never
turned into NULL here, because each analysis excludes a different set.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

CRASH_TABLES = (
    "crashes",
    "units",
    "primary_person",
    "charges",
    "damages",
    "endorsements",
    "restrictions",
)
CHILD_TABLES = CRASH_TABLES[1:]

# Declared type of every known column, in the feed's column order.
COLUMN_TYPES: dict[str, list[tuple[str, str]]] = {
    "crashes": [
        ("CRASH_ID", "bigint"),
        ("CRASH_TS", "timestamp"),
        ("RPT_TS", "timestamp"),
        ("CRASH_SEV_ID", "string"),
        ("CNTY_NAME", "string"),
        ("CITY_NAME", "string"),
        ("RPT_STREET_NAME", "string"),
        ("LATITUDE", "double"),
        ("LONGITUDE", "double"),
        ("NARRATIVE", "string"),
    ],
    "units": [
        ("CRASH_ID", "bigint"),
        ("UNIT_NBR", "int"),
        ("UNIT_DESC_ID", "string"),
        ("VIN", "string"),
        ("VEH_MOD_YEAR", "int"),
        ("VEH_COLOR_ID", "string"),
        ("VEH_MAKE_ID", "string"),
        ("VEH_MOD_ID", "string"),
        ("VEH_BODY_STYL_ID", "string"),
        ("VEH_LIC_STATE_ID", "string"),
        ("FIN_RESP_TYPE_ID", "string"),
        ("VEH_DMAG_SCL_1_ID", "string"),
        ("VEH_DMAG_SCL_2_ID", "string"),
        ("CONTRIB_FACTR_1_ID", "string"),
        ("CONTRIB_FACTR_2_ID", "string"),
        ("CONTRIB_FACTR_P1_ID", "string"),
        ("TOT_INJRY_CNT", "int"),
        ("DEATH_CNT", "int"),
    ],
    "primary_person": [
        ("CRASH_ID", "bigint"),
        ("UNIT_NBR", "int"),
        ("PRSN_NBR", "int"),
        ("PRSN_TYPE_ID", "string"),
        ("PRSN_INJRY_SEV_ID", "string"),
        ("PRSN_AGE", "int"),
        ("PRSN_ETHNICITY_ID", "string"),
        ("PRSN_GNDR_ID", "string"),
        ("PRSN_ALC_RSLT_ID", "string"),
        ("DRVR_LIC_TYPE_ID", "string"),
        ("DRVR_LIC_STATE_ID", "string"),
        ("DRVR_ZIP", "string"),
        ("TOT_INJRY_CNT", "int"),
        ("DEATH_CNT", "int"),
    ],
    "charges": [
        ("CRASH_ID", "bigint"),
        ("UNIT_NBR", "int"),
        ("PRSN_NBR", "int"),
        ("CHARGE", "string"),
        ("CITATION_NBR", "string"),
    ],
    "damages": [
        ("CRASH_ID", "bigint"),
        ("DAMAGED_PROPERTY", "string"),
    ],
    "endorsements": [
        ("CRASH_ID", "bigint"),
        ("UNIT_NBR", "int"),
        ("DRVR_LIC_ENDORS_ID", "string"),
    ],
    "restrictions": [
        ("CRASH_ID", "bigint"),
        ("UNIT_NBR", "int"),
        ("DRVR_LIC_RESTRIC_ID", "string"),
    ],
}


def ddl(table: str) -> str:
    """The declared schema of a table as a DDL string."""
    return ", ".join(f"{name} {kind}" for name, kind in COLUMN_TYPES[table])


class CrashTables:
    """Lazy, named access to the crash tables.

    ``root`` is a folder with ``<name>.parquet`` per table; ``paths`` maps a
    name to its own location instead. Each table is opened once per bundle
    on first use; nothing is read until an action runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        paths: Mapping[str, str] | None = None,
        frames: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self.paths = dict(paths or {})
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def path(self, name: str) -> str:
        if name in self.paths:
            return self.paths[name]
        if self.root is None:
            raise KeyError(f"no location for table {name!r}")
        return f"{self.root}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self.spark.read.parquet(self.path(name))
        return self._frames[name]


def reads(*tables: str) -> Callable:
    """Turn a plan over DataFrames into a query over a table folder.

    The decorated function is called as ``query(spark, root, **params)``; it
    opens the named tables below ``root`` and passes them, in order, to the
    plan. The plan itself stays available as ``query.plan`` for callers
    that already hold DataFrames.
    """

    def wrap(plan: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        def query(spark: SparkSession, root: str, **params) -> DataFrame:
            bundle = CrashTables(spark, root)
            return plan(*(bundle[name] for name in tables), **params)

        query.__name__ = plan.__name__
        query.__qualname__ = plan.__qualname__
        query.__doc__ = plan.__doc__
        query.__module__ = plan.__module__
        query.plan = plan
        query.tables = tables
        return query

    return wrap
