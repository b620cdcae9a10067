"""Hand-made rows for the exact rules: text order, NULLs, fan-out and ties."""

from __future__ import annotations

from pyspark.sql import functions as F

from crashlens.functions import labels as L
from crashlens.plans import analyses as A
from crashlens.plans import stated as S
from crashlens.sources.tables import ddl


def units_frame(spark, rows):
    """Units with only the named columns filled; the rest NULL."""
    names = [c.split()[0] for c in ddl("units").split(", ")]
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, ddl("units"))


def persons_frame(spark, rows):
    names = [c.split()[0] for c in ddl("primary_person").split(", ")]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], ddl("primary_person"))


def test_integer_like_plate_states(spark):
    values = ["98", " 98 ", "+7", "-0", "TX", " TX", "NA", "9.5", "99999999999", "", None, "\t12\n"]
    frame = spark.createDataFrame([(v,) for v in values], "s string")
    got = dict(frame.select("s", L.is_integer_like(F.col("s")).alias("n")).collect())
    assert got == {
        "98": True, " 98 ": True, "+7": True, "-0": True, "TX": False, " TX": False, "NA": False,
        "9.5": False, "99999999999": False, "": False, None: None, "\t12\n": True,
    }


def test_damage_scale_compares_as_text(spark):
    scales = ["DAMAGED 5", "DAMAGED 7 HIGHEST", "INVALID VALUE", "DAMAGED 10", "DAMAGED 4", "NA", "NO DAMAGE", None]
    frame = spark.createDataFrame([(s,) for s in scales], "s string")
    heavy = {r.s for r in frame.where(L.is_heavy_damage_text(F.col("s"))).collect()}
    assert heavy == {"DAMAGED 5", "DAMAGED 7 HIGHEST", "INVALID VALUE"}
    levels = dict(frame.select("s", L.damage_level(F.col("s")).alias("n")).collect())
    assert levels["DAMAGED 10"] == 10 and levels["DAMAGED 7 HIGHEST"] == 7 and levels["INVALID VALUE"] is None


def test_two_wheeler_either_test_wins_over_null(spark):
    units = units_frame(
        spark,
        [
            {"CRASH_ID": 1, "UNIT_NBR": 1, "VEH_BODY_STYL_ID": "POLICE MOTORCYCLE", "UNIT_DESC_ID": None},
            {"CRASH_ID": 1, "UNIT_NBR": 2, "VEH_BODY_STYL_ID": None, "UNIT_DESC_ID": "PEDALCYCLIST"},
            {"CRASH_ID": 1, "UNIT_NBR": 3, "VEH_BODY_STYL_ID": "motorcycle", "UNIT_DESC_ID": "pedalcyclist"},
            {"CRASH_ID": 1, "UNIT_NBR": 4, "VEH_BODY_STYL_ID": None, "UNIT_DESC_ID": None},
        ],
    )
    assert sorted(r.UNIT_NBR for r in A.two_wheelers.plan(units).collect()) == [1, 2]
    assert A.two_wheeler_count.plan(units).first()[0] == 2


def test_alcohol_pairs_weigh_positive_persons_by_all_units(spark):
    units = units_frame(
        spark,
        [
            {"CRASH_ID": 1, "UNIT_NBR": 1, "CONTRIB_FACTR_1_ID": "UNDER INFLUENCE - ALCOHOL"},
            {"CRASH_ID": 1, "UNIT_NBR": 2, "CONTRIB_FACTR_2_ID": "SPEEDING"},
            {"CRASH_ID": 1, "UNIT_NBR": 3},
            {"CRASH_ID": 2, "UNIT_NBR": 1, "CONTRIB_FACTR_1_ID": "alcohol - suspected"},
        ],
    )
    persons = persons_frame(
        spark,
        [
            {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1, "DRVR_ZIP": "77001", "PRSN_ALC_RSLT_ID": "Positive"},
            {"CRASH_ID": 1, "UNIT_NBR": 2, "PRSN_NBR": 1, "DRVR_ZIP": "77002", "PRSN_ALC_RSLT_ID": "Negative"},
            {"CRASH_ID": 1, "UNIT_NBR": 2, "PRSN_NBR": 2, "DRVR_ZIP": None, "PRSN_ALC_RSLT_ID": "Positive"},
            {"CRASH_ID": 2, "UNIT_NBR": 1, "PRSN_NBR": 1, "DRVR_ZIP": "77003", "PRSN_ALC_RSLT_ID": "POSITIVE"},
        ],
    )
    got = {r.DRVR_ZIP: r["count"] for r in A.alcohol_top_zips.plan(persons, units).collect()}
    # 77001 is positive: all 3 units of crash 1; 77002 only the 1 alcohol unit;
    # crash 2 has no upper-case ALCOHOL and no exact 'Positive'.
    assert got == {"77001": 3, "77002": 1}
    stated = {r.DRVR_ZIP: r.crash_count for r in S.alcohol_crash_zips_stated.plan(persons, units).collect()}
    assert stated == {"77001": 1, "77002": 1}


def test_top_ethnicity_ties_go_to_the_first_name(spark):
    units = units_frame(spark, [{"CRASH_ID": 1, "UNIT_NBR": 1, "VEH_BODY_STYL_ID": "VAN"}])
    persons = persons_frame(
        spark,
        [
            {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_ETHNICITY_ID": "WHITE"},
            {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 2, "PRSN_ETHNICITY_ID": "ASIAN"},
            {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 3, "PRSN_ETHNICITY_ID": "UNKNOWN"},
            {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 4, "PRSN_ETHNICITY_ID": "UNKNOWN"},
        ],
    )
    assert [tuple(r) for r in A.top_ethnicity_by_body_style.plan(persons, units).collect()] == [("VAN", "ASIAN")]


def test_speeding_triples_multiply_and_tests_apply(spark):
    units = units_frame(
        spark,
        [
            {"CRASH_ID": 1, "UNIT_NBR": 1, "VEH_MAKE_ID": "FORD", "VEH_COLOR_ID": "WHI", "VEH_LIC_STATE_ID": "TX"},
            {"CRASH_ID": 1, "UNIT_NBR": 2, "VEH_MAKE_ID": None, "VEH_COLOR_ID": "WHI", "VEH_LIC_STATE_ID": " TX"},
            {"CRASH_ID": 1, "UNIT_NBR": 3, "VEH_MAKE_ID": "KIA", "VEH_COLOR_ID": "WHI", "VEH_LIC_STATE_ID": "98"},
            {"CRASH_ID": 2, "UNIT_NBR": 1, "VEH_MAKE_ID": "FORD", "VEH_COLOR_ID": "NA", "VEH_LIC_STATE_ID": "TX"},
        ],
    )
    persons = persons_frame(
        spark,
        [
            {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1, "DRVR_LIC_TYPE_ID": "DRIVER LICENSE"},
            {"CRASH_ID": 1, "UNIT_NBR": 2, "PRSN_NBR": 1, "DRVR_LIC_TYPE_ID": "COMMERCIAL DRIVER LIC."},
            {"CRASH_ID": 1, "UNIT_NBR": 3, "PRSN_NBR": 1, "DRVR_LIC_TYPE_ID": "COMMERCIAL DRIVER LIC"},
            {"CRASH_ID": 2, "UNIT_NBR": 1, "PRSN_NBR": 1, "DRVR_LIC_TYPE_ID": "DRIVER LICENSE"},
        ],
    )
    charges = spark.createDataFrame(
        [(1, 1, 1, "FAIL TO CONTROL SPEED", None), (1, 1, 1, "SPEEDING", "A1"), (1, 2, 1, "speeding", None),
         (2, 1, 1, "SPEEDING", None)],
        ddl("charges"),
    )
    got = {r.VEH_MAKE_ID: r["count"] for r in A.speeding_make_counts.plan(persons, charges, units).collect()}
    # Crash 1: 2 licensed persons x 2 SPEED charges = weight 4 per kept unit;
    # KIA's state '98' is numeric; crash 2's colour 'NA' is never a top colour.
    assert got == {"FORD": 4, None: 4}
    unfiltered = {r.VEH_MAKE_ID: r["count"] for r in A.speeding_top_makes_unfiltered.plan(persons, charges, units).collect()}
    assert unfiltered == {"FORD": 5, None: 4, "KIA": 4}


def test_make_casualties_null_sums_rank_last(spark):
    units = units_frame(
        spark,
        [
            {"CRASH_ID": 1, "UNIT_NBR": 1, "VEH_MAKE_ID": "A", "TOT_INJRY_CNT": 1, "DEATH_CNT": None},
            {"CRASH_ID": 1, "UNIT_NBR": 2, "VEH_MAKE_ID": "B", "TOT_INJRY_CNT": 0, "DEATH_CNT": -1},
            {"CRASH_ID": 1, "UNIT_NBR": 3, "VEH_MAKE_ID": "NA", "TOT_INJRY_CNT": 9, "DEATH_CNT": 9},
            {"CRASH_ID": 1, "UNIT_NBR": 4, "VEH_MAKE_ID": None, "TOT_INJRY_CNT": 9, "DEATH_CNT": 9},
            {"CRASH_ID": 1, "UNIT_NBR": 5, "VEH_MAKE_ID": "C", "TOT_INJRY_CNT": 2, "DEATH_CNT": 0},
        ],
    )
    got = [tuple(r) for r in A.make_casualties_top15.plan(units).orderBy("rank").collect()]
    assert got == [(1, "C", 2), (2, "B", -1), (3, "A", None)]
    stated = [tuple(r) for r in S.make_casualties_stated.plan(units).collect()]
    assert stated == []


def test_analysis_7_keeps_unit_columns_when_notes_share_names(spark):
    units = units_frame(
        spark,
        [{"CRASH_ID": 1, "UNIT_NBR": 2, "VEH_DMAG_SCL_1_ID": "DAMAGED 6", "FIN_RESP_TYPE_ID": "LIABILITY INSURANCE POLICY"}],
    )
    # A note table with a column name that units also has.
    damages = spark.createDataFrame([(1, "NONE", 99)], "CRASH_ID bigint, DAMAGED_PROPERTY string, UNIT_NBR int")
    rows = A.insured_severe_damage.plan(damages, units).collect()
    assert [(r.CRASH_ID, r.DAMAGED_PROPERTY, r.UNIT_NBR) for r in rows] == [(1, "NONE", 2)]
