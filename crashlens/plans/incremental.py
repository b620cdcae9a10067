"""The batch report kept up to date set by set, from additive states.

Each new set of input rows adds a delta to a few states instead of
re-running the analyses over everything received:

* row states (male persons, two-wheelers, heavy insured units, no-damage
  notes, analysis-7 pairs) take the set's new rows; pairs with equally worded
  notes are one row with their number;
* count states keyed by a label or by crash (female states, make totals,
  persons per crash and ethnicity, units per crash and body style, ...)
  take the set's counts and are summed on read.

Pair counts over the crash-id join grow, for a new set, by
``new x (before + new) + before x new`` per crash, where *before* has the rows
of earlier sets; products can be summed row by row, so these aren't summed first.
The per-crash states are partitioned by crash-id range and *before* is read only
for the ranges the set's own crashes fall in, so a set costs its own rows plus
those ranges, never the raw history. Analysis 8 depends on the ten
most frequent colours of *all* units, which a set can change, so it is
re-derived from its per-crash states on every set.

Each state is an ordinary Parquet table below ``state/tables/<name>``,
partitioned by set and, where it is looked up by crash, by crash-id range.
A set's part is written once, so a stopped refresh resumes cleanly, and
however many sets there are, a state is read by one scan.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions import labels as L
from crashlens.operators.counting import COPIES, count_if, repeated, rows
from crashlens.operators.ranking import by_count_then_label, first_per_group, ranked, top_k
from crashlens.plans import analyses as A
from crashlens.plans.report import REPORT_INPUTS, answers, stored_table
from crashlens.sources import sinks
from crashlens.sources.csv_ingest import read_raw, typed_and_quarantine
from crashlens.sources.sinks import complete_attempt, write_attempt, write_table
from crashlens.sources.tables import COLUMN_TYPES, ddl

# Crash ids per range of the per-crash states' partitions. Ids grow with
# the data, so a set's crashes fall in few ranges and its lookups of the
# earlier state read only those ranges' folders.
CRASH_RANGE = 1 << 20
# Tables written at the same time. A set is small next to the cluster, so
# its many short Spark jobs would otherwise leave most cores idle.
WRITES_AT_ONCE = 6


def _at_once(write: Callable[..., object], calls: Iterable[tuple]) -> None:
    """Call ``write`` with each of ``calls``, several at a time; the first failure is raised."""
    with ThreadPoolExecutor(WRITES_AT_ONCE) as pool:
        for done in [pool.submit(write, *call) for call in calls]:
            done.result()


def _summed(keys: list[str], *measures: str) -> Callable[[DataFrame], DataFrame]:
    def fold(frame: DataFrame) -> DataFrame:
        return frame.groupBy(*keys).agg(*[F.sum(m).cast("bigint").alias(m) for m in measures])

    return fold


def _rows(frame: DataFrame) -> DataFrame:
    return frame


_UNIT_COLUMNS = ", ".join(f"{n} {k}" for n, k in COLUMN_TYPES["units"][1:])

# name -> (schema, fold). Row states are the union of all sets' rows; count
# states are summed.
STATES: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    "male_persons": (ddl("primary_person"), _rows),
    "two_wheelers": (ddl("units"), _rows),
    "heavy_insured_units": (f"{ddl('units')}, crash_range bigint", _rows),
    "no_damage_notes": ("CRASH_ID bigint, DAMAGED_PROPERTY string, crash_range bigint", _rows),
    "insured_severe_damage": (f"CRASH_ID bigint, DAMAGED_PROPERTY string, {_UNIT_COLUMNS}, {COPIES} bigint", repeated),
    "female_states": ("DRVR_LIC_STATE_ID string, n bigint", _summed(["DRVR_LIC_STATE_ID"], "n")),
    "make_casualties": ("VEH_MAKE_ID string, s bigint, n bigint", _summed(["VEH_MAKE_ID"], "s", "n")),
    "ethnicity_per_crash": (
        "CRASH_ID bigint, PRSN_ETHNICITY_ID string, n bigint, crash_range bigint",
        _summed(["crash_range", "CRASH_ID", "PRSN_ETHNICITY_ID"], "n"),
    ),
    "style_per_crash": (
        "CRASH_ID bigint, VEH_BODY_STYL_ID string, n bigint, crash_range bigint",
        _summed(["crash_range", "CRASH_ID", "VEH_BODY_STYL_ID"], "n"),
    ),
    "style_ethnicity_pairs": (
        "VEH_BODY_STYL_ID string, PRSN_ETHNICITY_ID string, n bigint",
        _summed(["VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID"], "n"),
    ),
    "units_per_crash": (
        "CRASH_ID bigint, u bigint, a bigint, crash_range bigint",
        _summed(["crash_range", "CRASH_ID"], "u", "a"),
    ),
    "zip_persons": (
        "CRASH_ID bigint, DRVR_ZIP string, pos boolean, n bigint, crash_range bigint",
        _summed(["crash_range", "CRASH_ID", "DRVR_ZIP", "pos"], "n"),
    ),
    "zip_pairs": ("DRVR_ZIP string, n bigint", _summed(["DRVR_ZIP"], "n")),
    "colour_counts": ("VEH_COLOR_ID string, n bigint", _summed(["VEH_COLOR_ID"], "n")),
    "licensed_per_crash": ("CRASH_ID bigint, n bigint", _summed(["CRASH_ID"], "n")),
    "speeding_per_crash": ("CRASH_ID bigint, n bigint", _summed(["CRASH_ID"], "n")),
    "valid_units_per_crash": (
        "CRASH_ID bigint, VEH_MAKE_ID string, VEH_COLOR_ID string, n bigint",
        _summed(["CRASH_ID", "VEH_MAKE_ID", "VEH_COLOR_ID"], "n"),
    ),
}

# Stored tables that are the union of per-set rows; the others are small
# per-label tables written whole for every set.
ROW_TABLES = ("male_persons", "two_wheelers", "insured_severe_damage")

# States looked up by crash for each new set: partitioned by crash range.
RANGED = ("heavy_insured_units", "no_damage_notes", "ethnicity_per_crash", "style_per_crash",
          "units_per_crash", "zip_persons")


def crash_range(crash_id: F.Column) -> F.Column:
    return F.floor(crash_id / F.lit(CRASH_RANGE)).cast("bigint")


class States:
    """Reads and writes the states of one refresh folder for set ``current``.

    ``ranges`` (the crash ranges of the set's own rows) limits what
    :meth:`before` reads of the range-partitioned states.
    """

    def __init__(self, spark: SparkSession, state: str, current: int, ranges: list[int] | None = None):
        self.spark = spark
        self.root = f"{state.rstrip('/')}/tables"
        self.current = current
        self.ranges = ranges

    def _stored(self, name: str, first: int, last: int) -> DataFrame:
        """The rows that sets ``first`` to ``last`` added to the state."""
        schema, _ = STATES[name]
        folder = f"{self.root}/{name}"
        sets = [(int(part.removeprefix("set=")), part) for part in sinks.list_children(self.spark, folder) if part.startswith("set=")]
        paths = [complete_attempt(self.spark, f"{folder}/{part}") for number, part in sets if first <= number <= last]
        paths = [path for path in paths if path is not None]
        empty = self.spark.createDataFrame([], schema)
        if not paths:
            return empty
        return self.spark.read.schema(schema).option("basePath", folder).parquet(*paths).select(*empty.columns)

    def before(self, name: str, and_added: bool = False) -> DataFrame:
        """The rows of earlier sets, and this set's with ``and_added`` (only the touched crash ranges)."""
        found = self._stored(name, 0, self.current if and_added else self.current - 1)
        if name in RANGED and self.ranges is not None:
            found = found.where(F.col("crash_range").isin(*self.ranges) if self.ranges else F.lit(False))
        return found.drop("crash_range")

    def added_ranges(self) -> list[int]:
        """The crash ranges of the rows this set added, by the names of their folders."""
        parts = set()
        for name in RANGED:
            parts.update(sinks.list_children(self.spark, complete_attempt(self.spark, f"{self.root}/{name}/set={self.current}")))
        ranges = [part.removeprefix("crash_range=") for part in parts if part.startswith("crash_range=")]
        # Rows without a crash id have a folder that isn't named by a number, and match no others.
        return sorted(int(number) for number in ranges if number.removeprefix("-").isdigit())

    def now(self, name: str) -> DataFrame:
        """The whole state, this set included."""
        return STATES[name][1](self._stored(name, 0, self.current)).drop("crash_range")

    def add(self, deltas: dict[str, DataFrame]) -> None:
        """Add this set's rows to each state, unless already done."""
        _at_once(self._add, deltas.items())

    def _add(self, name: str, delta: DataFrame) -> None:
        folder = f"{self.root}/{name}/set={self.current}"
        if complete_attempt(self.spark, folder) is None:
            partition_by = None
            if name in RANGED:
                delta = delta.withColumn("crash_range", crash_range(F.col("CRASH_ID")))
                partition_by = ["crash_range"]
            write_table(delta, f"{folder}/attempt={uuid.uuid4().hex}", partition_by=partition_by)

    def added(self, name: str) -> DataFrame:
        """The rows this set added, as stored."""
        return self._stored(name, self.current, self.current).drop("crash_range")


def _pair_delta(s: States, left: str, right: str, weight: F.Column, out: list[str]) -> DataFrame:
    """Sum of ``weight`` (of rows ``l`` and ``r``) over the pairs of a crash that this set adds."""
    pairs = [
        one.alias("l").join(other.alias("r"), "CRASH_ID").select(*out, weight.alias("n"))
        for one, other in (
            (s.added(left), s.before(right, and_added=True)),
            (s.before(left), s.added(right)),
        )
    ]
    return pairs[0].unionByName(pairs[1]).groupBy(*out).agg(F.sum("n").cast("bigint").alias("n"))


def _counted(frame: DataFrame, *keys: str) -> DataFrame:
    return frame.groupBy(*keys).agg(rows().alias("n"))


def add_set(spark: SparkSession, state: str, current: int, new: dict[str, DataFrame]) -> None:
    """Add the rows of set ``current`` (``new``: the four input tables' new rows)."""
    persons, units, charges, damages = (new[t] for t in ("primary_person", "units", "charges", "damages"))
    s = States(spark, state, current)

    casualty = F.col("TOT_INJRY_CNT").cast("bigint") + F.col("DEATH_CNT").cast("bigint")
    alcohol = L.has_alcohol_factor(F.col("CONTRIB_FACTR_1_ID"), F.col("CONTRIB_FACTR_2_ID"))
    positive = L.is_true(F.col("PRSN_ALC_RSLT_ID") == "Positive")
    known_ethnicity = ~F.col("PRSN_ETHNICITY_ID").isin(*L.EXCLUDED_ETHNICITIES)
    known_style = ~F.col("VEH_BODY_STYL_ID").isin(*L.EXCLUDED_BODY_STYLES)
    s.add({
        "male_persons": A.male_persons.plan(persons),
        "two_wheelers": A.two_wheelers.plan(units),
        "female_states": _counted(persons.where(F.col("PRSN_GNDR_ID") == "FEMALE"), "DRVR_LIC_STATE_ID"),
        "make_casualties": units.where(F.col("VEH_MAKE_ID") != "NA")
        .groupBy("VEH_MAKE_ID")
        .agg(F.sum(F.coalesce(casualty, F.lit(0))).cast("bigint").alias("s"), F.count(casualty).alias("n")),
        "ethnicity_per_crash": _counted(persons.where(known_ethnicity), "CRASH_ID", "PRSN_ETHNICITY_ID"),
        "style_per_crash": _counted(units.where(known_style), "CRASH_ID", "VEH_BODY_STYL_ID"),
        "units_per_crash": units.groupBy("CRASH_ID").agg(rows().alias("u"), count_if(alcohol).alias("a")),
        "zip_persons": _counted(
            persons.where(F.col("DRVR_ZIP").isNotNull()).withColumn("pos", positive), "CRASH_ID", "DRVR_ZIP", "pos"
        ),
        "heavy_insured_units": A.insured_heavy_units(units),
        "no_damage_notes": A.no_damage_notes(damages).select("CRASH_ID", "DAMAGED_PROPERTY"),
        # Analysis 8: per-crash counts; the colour test is applied on read.
        "colour_counts": _counted(units, "VEH_COLOR_ID"),
        "licensed_per_crash": _counted(A.licensed_drivers.plan(persons), "CRASH_ID"),
        "speeding_per_crash": _counted(A.speeding_charges.plan(charges), "CRASH_ID"),
        "valid_units_per_crash": _counted(
            units.where(L.is_valid_plate_state(F.col("VEH_LIC_STATE_ID"))), "CRASH_ID", "VEH_MAKE_ID", "VEH_COLOR_ID"
        ),
    })

    s.ranges = s.added_ranges()
    alcohol_units = F.when(F.col("l.pos"), F.col("r.u")).otherwise(F.col("r.a"))
    s.add({
        # Analysis 5: person-unit pairs per (body style, ethnicity).
        "style_ethnicity_pairs": _pair_delta(
            s, "ethnicity_per_crash", "style_per_crash", F.col("l.n") * F.col("r.n"), ["VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID"]
        ),
        # Analysis 6: kept unit-person pairs per ZIP.
        "zip_pairs": _pair_delta(s, "zip_persons", "units_per_crash", F.col("l.n") * alcohol_units, ["DRVR_ZIP"]),
        # Analysis 7: the pairs themselves.
        "insured_severe_damage": A.units_with_notes(
            s.added("heavy_insured_units"), s.before("no_damage_notes", and_added=True)
        ).unionByName(A.units_with_notes(s.before("heavy_insured_units"), s.added("no_damage_notes"))),
    })


def stored_tables(spark: SparkSession, state: str, current: int) -> dict[str, DataFrame]:
    """The eight stored tables as of set ``current``, from the states."""
    s = States(spark, state, current)
    female = s.now("female_states").withColumnRenamed("n", "count")
    makes = s.now("make_casualties").select(
        "VEH_MAKE_ID", F.when(F.col("n") > 0, F.col("s")).alias("total_injuries")
    )
    style_pairs = s.now("style_ethnicity_pairs").withColumnRenamed("n", "pair_count")
    zips = s.now("zip_pairs").withColumnRenamed("n", "count").where(F.col("count") > 0)
    colours = top_k(
        s.now("colour_counts").withColumnRenamed("n", "count").where(F.col("VEH_COLOR_ID") != "NA"),
        10,
        by_count_then_label("count", "VEH_COLOR_ID"),
    ).select("VEH_COLOR_ID")
    per_make = (
        s.before("valid_units_per_crash", and_added=True)
        .join(F.broadcast(colours), "VEH_COLOR_ID", "left_semi")
        .groupBy("CRASH_ID", "VEH_MAKE_ID")
        .agg(F.sum("n").alias("_u"))
    )
    triples = (
        s.now("licensed_per_crash").withColumnRenamed("n", "_p")
        .join(s.now("speeding_per_crash").withColumnRenamed("n", "_c"), "CRASH_ID")
        .join(per_make, "CRASH_ID")
        .groupBy("VEH_MAKE_ID")
        .agg(F.sum(F.col("_p") * F.col("_c") * F.col("_u")).cast("bigint").alias("count"))
    )
    best = first_per_group(style_pairs, ["VEH_BODY_STYL_ID"], "pair_count", "PRSN_ETHNICITY_ID")
    return {
        "male_persons": s.now("male_persons"),
        "two_wheelers": s.now("two_wheelers"),
        "female_state_counts": ranked(female, by_count_then_label("count", "DRVR_LIC_STATE_ID")),
        "make_casualties_top15": top_k(makes, 15, A.make_order()),
        "top_ethnicity_by_body_style": best.select("VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID"),
        "alcohol_top_zips": top_k(zips, 5, by_count_then_label("count", "DRVR_ZIP")),
        "insured_severe_damage": s.now("insured_severe_damage"),
        "speeding_make_counts": ranked(triples, A.speeding_order()),
    }


# ---------------------------------------------------------------- refresh


def completed_sets(spark: SparkSession, state: str, kind: str) -> list[int]:
    """Set numbers below ``state/kind`` that have a complete attempt."""
    numbers = []
    for name in sinks.list_children(spark, f"{state}/{kind}"):
        if name.startswith("set-") and complete_attempt(spark, f"{state}/{kind}/{name}"):
            numbers.append(int(name[4:]))
    return sorted(numbers)


def _set_name(n: int) -> str:
    return f"set-{n:06d}"


def refresh_report(
    spark: SparkSession,
    sources: dict[str, str],
    state: str,
    file_format: str = "parquet",
) -> DataFrame | None:
    """Bring the report up to date with extract files that arrived in ``sources``.

    ``sources`` maps each of the four input tables to the folder its extract
    files land in. Each call takes the files not yet processed as the next
    *set*: it first records the set's file list (``state/plans``), copies
    exactly those files into a columnar copy (``state/inputs``), adds the
    set's rows to the additive states (:func:`add_set`), writes the stored
    tables and the report for the set (``state/stored``,
    ``state/reports``) and marks the set done.
    The copy of a CSV file marks its rejected records, which are then written to ``state/quarantine``.
    Every step is an attempt with a completion marker, so a stopped refresh
    resumes its set with the same files; no file is read twice and none is
    skipped. Returns the latest report, or None before the first set.
    """
    state = state.rstrip("/")
    done = completed_sets(spark, state, "done")
    planned = completed_sets(spark, state, "plans")
    pending = [n for n in planned if n not in done]
    if pending:
        current = pending[0]
    else:
        listed = [(table, path) for table in REPORT_INPUTS for path in sinks.list_data_files(spark, sources[table])]
        fresh = spark.createDataFrame(listed, "table_name string, path string")
        earlier = [complete_attempt(spark, f"{state}/plans/{_set_name(n)}") for n in planned]
        if earlier:
            processed = spark.read.schema("table_name string, path string").parquet(*earlier).select("path")
            fresh = fresh.join(processed, "path", "left_anti")
        if fresh.isEmpty():
            return stored_table(spark, f"{state}/reports/{_set_name(done[-1])}", "report") if done else None
        current = (planned[-1] + 1) if planned else 1
        write_attempt(fresh.select("table_name", "path"), f"{state}/plans/{_set_name(current)}", single_file=True)
    plan = stored_table(spark, f"{state}/plans", _set_name(current))
    files = {table: [] for table in REPORT_INPUTS}
    for row in plan.collect():
        files[row.table_name].append(row.path)

    def copy_files(table: str, paths: list[str]) -> None:
        folder = f"{state}/inputs/{table}/{_set_name(current)}"
        quarantine = f"{state}/quarantine/{table}/{_set_name(current)}"

        def copied(frame: DataFrame) -> DataFrame:
            if complete_attempt(spark, folder) is None:
                write_attempt(frame, folder)
            return spark.read.parquet(complete_attempt(spark, folder))

        if paths and file_format == "csv":
            if complete_attempt(spark, folder) is None or complete_attempt(spark, quarantine) is None:
                _, rejected = typed_and_quarantine(read_raw(spark, paths), table, store=copied)
                write_attempt(rejected, quarantine)
        elif complete_attempt(spark, folder) is None:
            write_attempt(spark.read.format(file_format).load(paths) if paths else _empty_like(spark, table), folder)

    _at_once(copy_files, files.items())
    new_rows = {
        table: spark.read.schema(ddl(table)).parquet(
            complete_attempt(spark, f"{state}/inputs/{table}/{_set_name(current)}")
        )
        for table in REPORT_INPUTS
    }
    add_set(spark, state, current, new_rows)
    tables = stored_tables(spark, state, current)
    stored_folder = f"{state}/stored/{_set_name(current)}"

    def store(name: str, frame: DataFrame) -> None:
        if complete_attempt(spark, f"{stored_folder}/{name}") is None:
            write_attempt(frame, f"{stored_folder}/{name}", single_file=True)

    _at_once(store, [(name, frame) for name, frame in tables.items() if name not in ROW_TABLES])
    report_folder = f"{state}/reports/{_set_name(current)}/report"
    if complete_attempt(spark, report_folder) is None:
        report = answers(lambda name: refreshed_table(spark, state, name, current))
        write_attempt(report, report_folder, single_file=True)
    done_folder = f"{state}/done/{_set_name(current)}"
    if complete_attempt(spark, done_folder) is None:
        write_attempt(spark.createDataFrame([(current,)], "set int"), done_folder, single_file=True)
    return stored_table(spark, f"{state}/reports/{_set_name(current)}", "report")


def refreshed_table(spark: SparkSession, state: str, name: str, upto: int | None = None) -> DataFrame:
    """Stored table ``name`` of an incremental refresh, as of set ``upto``
    (default: the last finished set). Row tables are the union of per-set
    rows; the per-label tables are written whole for each set."""
    state = state.rstrip("/")
    if upto is None:
        finished = completed_sets(spark, state, "done")
        if not finished:
            raise FileNotFoundError(f"no finished set below {state}")
        upto = finished[-1]
    if name in ROW_TABLES:
        return States(spark, state, upto).now(name)
    return stored_table(spark, f"{state}/stored/{_set_name(upto)}", name)


def _empty_like(spark: SparkSession, table: str) -> DataFrame:
    """An empty table with the declared columns, for a set without files of it."""
    return spark.createDataFrame([], ddl(table))


def incremental_report_refresh(
    spark: SparkSession, sources: dict[str, str], state: str, file_format: str = "parquet"
) -> DataFrame | None:
    """Process every file set that has arrived, one set at a time; return the report."""
    while True:
        finished = completed_sets(spark, state, "done")
        report = refresh_report(spark, sources, state, file_format)
        if completed_sets(spark, state, "done") == finished:
            return report
