"""Hand-worked cases for rounding, parsing, cut-offs, grading and ordering."""

import os

from pyspark.sql import functions as F
from rows import D, day, feed, plants, published, readings, responses

from wattline.functions.values import local_day, mwh_from_text, plant_id_from_label
from wattline.operators import annual, attempts, capacity, mart, monthly, quality, reconcile, seasonality
from wattline.operators.catalog import plant_candidates

FIELDS = ["date", "hour", "powerPlantName", "total"]


def one_plant(spark, cap="10", until=None, name="Ada"):
    return plants(spark, [(1, name, "Wind", cap, until, 7)])


def test_half_even_monthly_rounding(spark):
    p = plants(spark, [(1, "A", "Wind", "10", None, 7), (2, "B", "Wind", "10", None, 7)])
    r = readings(spark, [("2021-01-01", "00:00", 1, "0.125"), ("2021-01-02", "00:00", 1, "0.125"),
                         ("2021-01-01", "00:00", 2, "0.35")])
    got = {row.plant_id: row.mwh for row in mart.monthly_by_plant(r, p).collect()}
    assert got == {1: D("0.2"), 2: D("0.4")}


def test_cascade_sums_rounded_months(spark):
    p = plants(spark, [(i, f"P{i}", "Wind", "10", None, 7) for i in (1, 2, 3)])
    r = readings(spark, [("2021-01-01", "00:00", i, "0.04") for i in (1, 2, 3)])
    m = mart.monthly_by_plant(r, p)
    assert monthly.monthly_total(m).first().mwh == D("0.0")
    assert annual.annual_by_fuel(m).first().gwh == D("0.0")


def test_local_day_ignores_offset_and_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([("2020-01-01T00:00:00+03:00",), ("2020-01-01 00:00:00+03:00",),
                                    ("2020-02-30T00:00:00+03:00",), ("junk",)], "d string")
        got = [r[0] for r in df.select(local_day(F.col("d"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [day("2020-01-01"), day("2020-01-01"), None, None]


def test_label_parsing(spark):
    labels = ["A-40W01-12", "A-B-7", "UNLABELLED", " X-Y-0042 ", "A-B-12C", None, "NO HYPHEN 12", "A-"]
    df = spark.createDataFrame([(x,) for x in labels], "l string")
    got = [r[0] for r in df.select(plant_id_from_label(F.col("l"))).collect()]
    assert got == [12, 7, None, 42, None, None, None, None]


def test_number_parsing(spark):
    texts = ["1.5", " 2 ", "1,5", "nan", "inf", None, "-3", "", "-", "n/a", "1.2345"]
    df = spark.createDataFrame([(x,) for x in texts], "t string")
    got = [r[0] for r in df.select(mwh_from_text(F.col("t"))).collect()]
    assert got == [D("1.500"), D("2.000"), 0, 0, 0, 0, D("-3.000"), 0, 0, 0, 0]


def test_ownership_cut_off_keeps_last_day(spark):
    p = one_plant(spark, until="2021-06-15")
    r = readings(spark, [("2021-06-15", "00:00", 1, "5"), ("2021-06-16", "00:00", 1, "7"),
                         ("2021-06-16", "00:00", 99, "1")])
    kept = mart.owned_readings(r, p).collect()
    assert sorted((x.plant_id, str(x.reading_date)) for x in kept) == [(1, "2021-06-15"), (99, "2021-06-16")]
    assert quality.post_sale_readings(r, p).first().mwh == D("7")


def test_pending_days_and_refetch_partial(spark):
    p = plants(spark, [(i, f"P{i}", "Wind", "10", None, 7) for i in range(15)])
    full = [("2021-01-01", f"{h:02d}:00", i, "1") for h in range(24) for i in range(15)]
    partial = [("2021-01-03", "00:00", 0, "1")]
    r = readings(spark, full + partial)
    window = ("2021-01-01", "2021-01-06")
    got = [x.day for x in quality.pending_days(spark, r, p, *window).orderBy("day").collect()]
    assert got == [day("2021-01-02"), day("2021-01-04"), day("2021-01-05")]
    got = [x.day for x in quality.pending_days(spark, r, p, *window, refetch_partial=True).orderBy("day").collect()]
    assert got == [day("2021-01-02"), day("2021-01-03"), day("2021-01-04"), day("2021-01-05")]
    assert quality.day_spine(spark, "2021-01-06", "2021-01-01").count() == 0


def test_threshold_and_completeness(spark):
    p = plants(spark, [(i, f"P{i}", "Wind", "10", None, 7) for i in range(15)])
    rows = ([("2021-01-01", "00:00", 0, "1")] * 288 + [("2021-01-02", "00:00", 0, "1")] * 287)
    r = readings(spark, rows)
    status = {x.day: x.status for x in quality.day_status(spark, r, p, "2021-01-01", "2021-01-04").collect()}
    assert status == {day("2021-01-01"): "ok", day("2021-01-02"): "partial_day",
                      day("2021-01-03"): "empty_response"}
    c = quality.completeness(r, p).first()
    assert (c.days, c.complete_days, c.partial_days, c.pct) == (2, 1, 1, 50.0)


def _graded(spark, outcomes):
    """One batch-day per list of outcomes; each outcome becomes one attempt."""
    p = plants(spark, [(1, "A", "Wind", "10", None, 7)])
    log, rows, rid = [], [], 0
    for d, seq in enumerate(outcomes):
        date = f"2021-01-{d + 1:02d}"
        for a, outcome in enumerate(seq, start=1):
            rid += 1
            at = f"2021-02-01T00:00:{rid:02d}"
            if outcome == "error":
                log.append((rid, 7, 1, date, a, at, "boom", None))
                continue
            fields = ["date", "hour", "plantLabel", "total"] if outcome == "schema" else FIELDS
            log.append((rid, 7, 1, date, a, at, None, [] if outcome == "empty" else fields))
            n = {"ok": 24, "partial": 3, "schema": 24, "empty": 0}[outcome]
            rows += [(rid, f"{date}T{h:02d}:00:00+03:00", f"{h:02d}:00", "A-X-1", "1") for h in range(n)]
    return attempts.grade_replies(responses(spark, log), feed(spark, rows), p)


def test_retry_rules(spark):
    resolved = attempts.resolve_attempts(_graded(spark, [["error", "empty", "ok"], ["error", "error", "empty"],
                                                         ["schema", "ok"], ["partial"]]))
    got = {x.request_date.day: (x.status, x.attempt) for x in resolved.collect()}
    assert got == {1: ("ok", 3), 2: ("empty_response", 3), 3: ("schema_mismatch", 1), 4: ("partial_day", 1)}


def test_later_run_supersedes(spark):
    p = plants(spark, [(1, "A", "Wind", "10", None, 7)])
    log = [(1, 7, 1, "2021-01-01", 1, "2021-01-02T00:00:00", "boom", None),
           (2, 7, 2, "2021-01-01", 1, "2021-02-01T00:00:00", None, FIELDS),
           (2, 7, 2, "2021-01-01", 1, "2021-02-01T00:00:00", None, FIELDS)]  # logged twice
    rows = [(2, "2021-01-01T00:00:00+03:00", "00:00", "A-X-1", "1")] * 30
    graded = attempts.grade_replies(responses(spark, log), feed(spark, rows), p)
    assert graded.count() == 2
    decided = attempts.resolve_attempts(graded).first()
    assert (decided.run_id, decided.status, decided.kept_rows) == (2, "ok", 30)


def test_status_counts_and_placeholder(spark):
    problems = attempts.problem_days(attempts.resolve_attempts(
        _graded(spark, [["error"] * 3, ["error"] * 3, ["partial"]])))
    rows = {r.status: (r.days, r.position, r.summary) for r in attempts.status_counts(problems).collect()}
    assert rows == {"api_error": (2, 1, "api_error: 2, partial_day: 1"),
                    "partial_day": (1, 2, "api_error: 2, partial_day: 1")}
    empty = attempts.status_counts(problems.limit(0)).collect()
    assert [(r.status, r.days, r.position, r.summary) for r in empty] == [(None, 0, None, "None logged")]


def _mart(spark, plant_rows, reading_rows):
    p = plants(spark, plant_rows)
    return mart.monthly_by_plant(readings(spark, reading_rows), p), p


def test_full_year_from_two_plants_and_no_full_year(spark):
    rows = [(f"2021-{m:02d}-01", "00:00", 1 if m <= 6 else 2, "1") for m in range(1, 13)]
    m, _ = _mart(spark, [(1, "A", "Wind", "10", None, 7), (2, "B", "Wind", "10", None, 7)], rows)
    fy = annual.full_years(m).collect()
    assert [(r.year, r.latest, r.label) for r in fy] == [(2021, True, "Avg 2021-21")]
    m11, p = _mart(spark, [(1, "A", "Wind", "10", None, 7)],
                   [(f"2021-{mm:02d}-01", "00:00", 1, "1") for mm in range(1, 12)])
    assert annual.full_years(m11).count() == 0
    assert capacity.headline_metrics(readings(spark, [("2021-01-01", "00:00", 1, "1")]), m11, p).count() == 0
    assert annual.rank_plants(annual.annual_by_plant(m11), monthly=m11).count() == 0


def test_capacity_factor_and_average(spark):
    rows = ([(f"2020-{mm:02d}-01", "00:00", 1, "7320") for mm in range(1, 13)]
            + [(f"2021-{mm:02d}-01", "00:00", 2, "1") for mm in range(1, 13)])
    m, p = _mart(spark, [(1, "A", "Wind", "10", None, 7), (2, "B", "Wind", None, None, 7)], rows)
    factors = {(r.plant_id, r.year): r.factor for r in capacity.capacity_factor(m, p).collect()}
    assert factors == {(1, 2020): 100, (1, 2021): 0, (2, 2020): None, (2, 2021): None}
    avg = {r.plant_id: r.avg_factor for r in capacity.average_capacity_factor(capacity.capacity_factor(m, p)).collect()}
    assert avg == {1: 50, 2: None}


def test_seasonal_mean_is_half_even(spark):
    rows = [("2019-01-05", "00:00", 1, "100"), ("2021-01-05", "00:00", 1, "201")]
    m, _ = _mart(spark, [(1, "A", "Wind", "10", None, 7)], rows)
    row = seasonality.seasonality(m).first()
    assert (row.mwh_mean, row.years) == (150, 2)


def test_installed_capacity(spark):
    p = plants(spark, [(1, "A", "Wind", "10", None, 7), (2, "B", "Wind", "20", "2020-01-01", 7),
                       (3, "C", "Wind", None, None, 7)])
    c = capacity.installed_capacity(p).first()
    assert (c.capacity_mw, c.plants, c.unknown) == (D("30.00"), 3, 1)


def test_ties_and_name_order(spark):
    names = ["Çay", "Zirve", "İnci", "Ada"]
    rows = [(f"2030-{mm:02d}-01", "00:00", i + 1, "5") for i in range(4) for mm in range(1, 13)]
    m, _ = _mart(spark, [(i + 1, n, "Wind", "10", None, 7) for i, n in enumerate(names)], rows)
    ranks = annual.rank_plants(annual.annual_by_plant(m), monthly=m).orderBy("rank").collect()
    assert [(r.plant_name, r.year) for r in ranks] == [("Ada", 2030), ("Zirve", 2030), ("Çay", 2030),
                                                       ("İnci", 2030)]
    assert capacity.top_plant(m).first().plant_name == "Ada"
    report = monthly.by_plant_report(m).where(F.col("period") == "2030-01").orderBy("position").collect()
    assert [r.plant_name for r in report] == ["Ada", "Zirve", "Çay", "İnci"]


def test_duplicates_count_twice(spark):
    r = readings(spark, [("2021-01-01", "00:00", 1, "5")] * 2)
    m, _ = _mart(spark, [(1, "A", "Wind", "10", None, 7)], [("2021-01-01", "00:00", 1, "5")] * 2)
    assert m.first().mwh == D("10.0")
    dup = quality.duplicate_readings(r).first()
    assert dup.copies == 2


def test_reconcile_and_bands(spark):
    annual_fuel = spark.createDataFrame([(2020, "Wind", D("1.0"))], "year int, fuel_type string, gwh decimal(18,1)")
    reported = reconcile.reported_latest(published(spark, [
        (2020, "Solar", "3.0", 2021), (2020, "Wind ", "0", 2021), (2020, "Wind", "9", 2020),
        (2021, "Wind", None, 2022), (2021, "Wind", "5", 2021)]))
    got = {(r.year, r.fuel_type): (r.actual_gwh, r.diff_gwh, r.diff_pct)
           for r in reconcile.reconcile(annual_fuel, reported).collect()}
    assert got == {(2020, "Solar"): (D("0.0"), D("-3.0"), -100.0), (2020, "Wind"): (D("1.0"), D("1.0"), None),
                   (2021, "Wind"): (D("0.0"), None, None)}
    diffs = spark.createDataFrame([(2020, "X", D(v)) for v in ["-50.1", "-50", "-9.9", "10", "50", "50.1"]],
                                  "year int, fuel_type string, diff_gwh decimal(19,1)")
    bands = [r.band for r in reconcile.variance_band(diffs).collect()]
    assert bands == ["low", "none", "close", "none", "none", "high"]


def test_keyword_search_folds_turkish_letters(spark):
    # Made-up catalogue rows for the test.
    catalog = spark.createDataFrame(
        [(1, "SARIÇAM İLK HES", "Other A.Ş."), (2, "DERE RES", "Sarıçam ilk Enerji"), (3, "TEPE GES", "X")],
        "catalog_id bigint, name string, organization string")
    p = plants(spark, [(1, "Sarıçam", "Hydroelectric", "10", None, 7)])
    got = {(r.catalog_id, r.status) for r in plant_candidates(spark, catalog, p, ["sarıçam İLK"]).collect()}
    assert got == {(1, "confirmed"), (2, "false_match")}


def test_calendar_hours_option(spark):
    rows = [(f"2020-{mm:02d}-01", "00:00", 1, "7320") for mm in range(1, 13)]
    m, p = _mart(spark, [(1, "A", "Wind", "10", None, 7)], rows)
    fixed = capacity.capacity_factor(m, p).first().factor
    leap = capacity.capacity_factor(m, p, hours=None).first().factor
    assert (fixed, leap) == (100, 100)
    rows = [(f"2020-{mm:02d}-01", "00:00", 1, "7340") for mm in range(1, 13)]
    m, p = _mart(spark, [(1, "A", "Wind", "10", None, 7)], rows)
    assert capacity.capacity_factor(m, p).first().factor == 101
    assert capacity.capacity_factor(m, p, hours=None).first().factor == 100


def test_nested_figures_flatten(spark):
    nested = spark.createDataFrame([(2021, {"Wind": D("706.3"), "Solar": D("0.0")})],
                                   "year int, figures map<string, decimal(18,1)>")
    got = {(r.year, r.fuel_type): r.reported_gwh for r in reconcile.reported_figures(nested).collect()}
    assert got == {(2021, "Wind"): D("706.3"), (2021, "Solar"): D("0.0")}


def test_readings_csv_round_trip_accepts_both_day_spellings(spark, scratch):
    from wattline.sources.csv_history import read_readings_csv
    from wattline.sources.store import write_readings

    r = readings(spark, [("2021-01-01", "00:00", 1, "1.5"), ("2021-01-02", None, 2, None)])
    write_readings(r, f"{scratch}/csv", "csv")
    back = read_readings_csv(spark, f"{scratch}/csv")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, r.collect()), key=str)
    # An older file: its own header names, and a full local timestamp in place of the day.
    with open(f"{scratch}/old.csv", "w") as out:
        out.write("date,hour,pp_id,production_mwh\n2021-01-03T00:00:00+03:00,01:00,5,2.25\n"
                  "2021-01-03,02:00,5,x\n2021-01-03,03:00,5,\n")
    old = read_readings_csv(spark, f"{scratch}/old.csv").collect()
    assert [(x.reading_date, x.hour, x.plant_id, x.mwh) for x in old] == [
        (day("2021-01-03"), "01:00", 5, D("2.250")), (day("2021-01-03"), "03:00", 5, None)]


def test_csv_files_with_different_or_broken_headers(spark, scratch):
    from wattline.sources.csv_history import read_readings_csv

    # Made-up files: two field orders, and one header without the plant.
    os.makedirs(f"{scratch}/files")
    for name, text in {"a": "date,hour,pp_id,production_mwh\n2021-01-03,01:00,5,2\n",
                       "b": "production_mwh,pp_id,date,hour\n3,6.0,2021-01-04,02:00\n2021-01-04,02:00\n",
                       "c": "date,hour,production_mwh\n2021-01-05,01:00,2\n2021-01-05,02:00,2\n"}.items():
        with open(f"{scratch}/files/{name}.csv", "w") as out:
            out.write(text)
    found = read_readings_csv(spark, f"{scratch}/files", f"{scratch}/rejects").collect()
    assert sorted((str(x.reading_date), x.hour, x.plant_id, x.mwh) for x in found) == [
        ("2021-01-03", "01:00", 5, D(2)), ("2021-01-04", "02:00", 6, D(3))]
    rejects = spark.read.parquet(f"{scratch}/rejects").collect()
    assert sorted((r.file_name[-5:], r.reason) for r in rejects) == [
        ("b.csv", "field_count"), ("c.csv", "header_lacks_field"), ("c.csv", "header_lacks_field")]


def test_a_year_without_known_values_is_unknown_not_zero(spark):
    p = one_plant(spark)
    hours = [(f"{y}-{m:02d}-01", "00:00", pid, v) for y, pid, v in ((2020, 1, "7300"), (2021, 1, None), (2021, 2, "1"), (2022, 2, "1"))
             for m in range(1, 13)]
    m = mart.monthly_by_plant(readings(spark, hours), p)
    factors = capacity.capacity_factor(m, p)
    assert {r.year: (r.gwh, r.factor) for r in factors.collect()} == {2020: (D("87.6"), 100), 2021: (None, None), 2022: (0, 0)}
    average = capacity.average_capacity_factor(factors).first()
    assert (average.avg_factor, average.years) == (50, 2)
    matrix = annual.annual_matrix(annual.annual_by_plant(m))
    row = matrix.where("plant_id = 1").first()
    assert (row.gwh_2020, row.gwh_2021, row.gwh_2022, row.total) == (D("87.6"), None, 0, D("87.6"))
    heat = seasonality.heat_scale(matrix, factors, seasonality.seasonality_matrix(seasonality.seasonality(m), p))
    cell = heat.where("kind = 'annual' and plant_id = 1 and column = 2021").first()
    assert (cell.value, cell.score) == (None, None)
