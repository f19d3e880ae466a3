"""Landing jobs: turn downloaded archives and fetched responses into landed files.

Landed files follow one layout: comma-separated UTF-8 text named by the
wanted input, with a header whose first name is blank (the 0-based ordinal)
and the source's columns after it. Only wanted inputs not landed yet are
landed, so a rerun over the same folder lands nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestats.operators import landing, prepare
from ridestats.operators.joins import fits_broadcast
from ridestats.plans import inputs, jobs
from ridestats.plans.inputs import WEATHER_FILE_FIELDS
from ridestats.plans.runlog import record, report
from ridestats.schema import TRIP_FIELDS, WEATHER_FIELDS
from ridestats.session import (
    FETCH_REQUESTS,
    TRIP_ARCHIVES,
    TRIP_ROWS,
    WEATHER_LANDED,
    WEATHER_RESPONSES,
    read_input,
    run_folder,
)
from ridestats.sources import archives as arch
from ridestats.sources import files, responses as resp
from ridestats.sources.csv import land_csv
from ridestats.sources.records import scan_landed, scan_records
from ridestats.sources.tables import TableStore

# Most tasks used to open archives at once.
MAX_ARCHIVE_TASKS = 4096


def _small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if fits_broadcast(df) else df


def landing_names(spark: SparkSession, tables: str) -> DataFrame:
    """The landed file name of every wanted input."""
    requests = read_input(spark, tables, FETCH_REQUESTS)
    return landing.landing_names(requests).select("request_id", "kind", "landing_name")


def _landed_names(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    names = (
        read_input(spark, tables, TRIP_ROWS)
        .select(F.col("source_file").alias("landing_name"))
        .union(read_input(spark, tables, WEATHER_LANDED).select(F.col("source_file").alias("landing_name")))
    )
    if folder is not None:
        present = [n for n in files.list_names(spark, folder) if not n.startswith(("_", "."))]
        if present:
            names = names.union(spark.createDataFrame([(n,) for n in present], "landing_name string"))
    return names.distinct()


def pending_requests(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Wanted inputs, with kind and range, whose file is neither among the landed rows nor in ``folder``."""
    requests = read_input(spark, tables, FETCH_REQUESTS)
    return landing.pending(requests, _landed_names(spark, tables, folder))


def lacking_sources(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Pending inputs that no archive or response at hand can be landed from, so they have to be fetched."""
    pending = pending_requests(spark, tables, folder and f"{folder}/{inputs.LANDED}")
    pending = pending.withColumn("archive_name", arch.archive_for(F.col("landing_name")))
    archives = inputs.trip_archives(spark, tables, folder)
    archives = archives.join(_small(pending.select("archive_name")), "archive_name", "left_semi")
    latest = arch.latest_archives(archives)
    whole = arch.count_members(latest, _archive_tasks(spark, latest)).where(F.col("outcome") == "ok")
    key = ["station", "period_start", "period_end"]
    answered = resp.usable(inputs.weather_responses(spark, tables, folder)).select(*key, F.lit("weather").alias("kind")).distinct()
    lacking = pending.join(whole, "archive_name", "left_anti").join(answered, ["kind", *key], "left_anti")
    return lacking.drop("archive_name")


def pending_inputs(spark: SparkSession, tables: str) -> DataFrame:
    """Wanted landing names whose file is not landed yet, with their kind.

    Requests without a landing name are listed in the run folder.
    """
    requests = read_input(spark, tables, FETCH_REQUESTS)
    store = TableStore(spark, run_folder(spark, "pending_inputs"))
    report(store, landing.nameless(requests), "nameless_requests", "requests lack a part of their landing name")
    return pending_requests(spark, tables).select("landing_name", "kind")


def archive_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Every downloaded archive row as usable, missing its member, or unreadable."""
    return arch.audit_archives(read_input(spark, tables, TRIP_ARCHIVES))


def response_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Every fetched weather response as usable or by how it failed."""
    return resp.audit_responses(read_input(spark, tables, WEATHER_RESPONSES))


def _archive_tasks(spark: SparkSession, latest: DataFrame) -> int:
    return min(max(latest.select("archive_name").count(), 1), MAX_ARCHIVE_TASKS)


def row_ordinal(spark: SparkSession, tables: str) -> DataFrame:
    """Each record of each latest usable archive's member, numbered from zero."""
    archives = read_input(spark, tables, TRIP_ARCHIVES)
    usable = arch.audit_archives(archives).where(F.col("outcome") == "ok")
    latest = arch.latest_archives(archives, usable)
    rows = arch.read_archives(latest, _archive_tasks(spark, latest))
    return rows.select(F.col("source_file").alias("landing_name"), "_c0", "bikeid")


def zip_ingest(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Read the trip member of each latest archive and land it as a CSV file named by the member.

    Archives that do not open, lack the member or hold a damaged one yield no rows;
    all of them are listed in the run folder. Returns the landed files read back.
    """
    run = run_folder(spark, "zip_ingest")
    target = target or run + "/landed"
    latest = arch.latest_archives(read_input(spark, tables, TRIP_ARCHIVES))
    tasks = _archive_tasks(spark, latest)
    unusable = arch.count_members(latest, tasks).where(F.col("outcome") != "ok")
    report(TableStore(spark, run), unusable, "unusable_archives", "archives are not usable")
    rows = arch.read_archives(latest, tasks)
    land_csv(spark, rows, target, TRIP_FIELDS, colocated=True)
    return scan_landed(spark, target, TRIP_FIELDS, TableStore(spark, run))


def land_plain_csv(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Land the unzipped trip CSV files at ``source`` under their names, their records numbered from zero.

    A large file is read by many tasks, also if values hold line breaks. Earlier
    copies in ``target`` are replaced. Returns the landed files read back.
    """
    run = run_folder(spark, "land_plain_csv")
    target = target or run + "/landed"
    land_csv(spark, scan_records(spark, source, TRIP_FIELDS, TableStore(spark, run)), target, TRIP_FIELDS)
    return scan_landed(spark, target, TRIP_FIELDS, TableStore(spark, run + "/read_back"))


def json_records(spark: SparkSession, tables: str) -> DataFrame:
    """Every element of every response's data array, one column per field."""
    responses = read_input(spark, tables, WEATHER_RESPONSES)
    lacking = responses.where(resp.data_array("body").isNull()).select("response_id")
    report(TableStore(spark, run_folder(spark, "json_records")), lacking, "without_data", "responses have no data array")
    return resp.records(responses, "response_id")


def observation_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Station-day readings from the latest usable response of each requested range."""
    responses = read_input(spark, tables, WEATHER_RESPONSES)
    key = ["station", "period_start", "period_end"]
    latest = resp.latest_usable(responses)
    without = responses.select(*key).distinct().join(latest.select(*key), key, "left_anti")
    store = TableStore(spark, run_folder(spark, "observation_ingest"))
    report(store, without, "ranges_without_response", "requested ranges have no usable response")
    recs = resp.records(latest, *key)
    return recs.select(*key, F.col("position").cast("bigint").alias("_c0"), "date", *WEATHER_FIELDS)


def csv_landing(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Write the distinct landed weather rows back as one CSV file per source file."""
    run = run_folder(spark, "csv_landing")
    target = target or run + "/landed"
    rows = prepare.drop_copies(read_input(spark, tables, WEATHER_LANDED))
    land_csv(spark, rows, target, WEATHER_FILE_FIELDS)
    return scan_landed(spark, target, WEATHER_FILE_FIELDS, TableStore(spark, run))


def _number_text(c: str):
    return F.col(c).cast("string")


def land_trips(spark: SparkSession, archives: DataFrame, pending: DataFrame, target: str, work: TableStore) -> DataFrame:
    """Unzip the latest archive of each pending trip name into ``target``; one outcome row per name."""
    names = pending.where(F.col("kind") == "trips").select(
        "landing_name", arch.archive_for(F.col("landing_name")).alias("archive_name")
    )
    archives = archives.join(_small(names.select("archive_name")), "archive_name", "left_semi")
    latest = arch.latest_archives(archives)
    tasks = _archive_tasks(spark, latest)
    audit = work.materialize(arch.count_members(latest, tasks), "archive_audit")
    report(work, audit.where(F.col("outcome") != "ok"), "unusable_archives", "archives are not usable")
    ok = audit.where(F.col("outcome") == "ok")
    usable = latest.join(_small(ok.select("archive_name")), "archive_name", "left_semi")
    rows = arch.read_archives(usable, tasks)
    # A member with a header alone becomes such a file.
    empty = names.join(ok.where(F.col("records") == 0), "archive_name", "left_semi").select("landing_name")
    land_csv(spark, rows, target, TRIP_FIELDS, empty_names=[r.landing_name for r in empty.collect()], colocated=True)
    tried = archives.select("archive_name").distinct().withColumn("has_archive", F.lit(True))
    landed = F.col("outcome") == "ok"
    return (
        names.join(tried, "archive_name", "left")
        .join(audit, "archive_name", "left")
        .select(
            "landing_name",
            F.lit("trips").alias("kind"),
            F.when(landed, "landed").when(F.col("has_archive"), "failed").otherwise("missing").alias("outcome"),
            F.coalesce("records", F.lit(0)).cast("bigint").alias("rows_landed"),
        )
    )


def land_weather(spark: SparkSession, responses: DataFrame, pending: DataFrame, target: str, work: TableStore) -> DataFrame:
    """Flatten the latest usable response of each pending weather range into ``target``."""
    key = ["station", "period_start", "period_end"]
    names = pending.where(F.col("kind") == "weather").select("landing_name", *key)
    responses = responses.join(_small(names), key, "left_semi")
    chosen = resp.latest_usable(responses).join(_small(names), key)
    sizes = work.materialize(chosen.select("landing_name", F.size(resp.data_array("body")).alias("n")), "records")
    rows = resp.records(chosen, "landing_name", "station").select(
        F.col("landing_name").alias("source_file"),
        F.col("position").cast("string").alias("_c0"),
        "station",
        "date",
        *[_number_text(f).alias(f) for f in WEATHER_FIELDS],
    )
    empty = [r.landing_name for r in sizes.where(F.col("n") == 0).collect()]
    land_csv(spark, rows, target, WEATHER_FILE_FIELDS, empty_names=empty)
    unusable = (
        responses.join(_small(names), key)
        .join(sizes.select("landing_name"), "landing_name", "left_anti")
        .select("landing_name", "response_id")
    )
    report(work, unusable, "unusable_responses", "responses are not usable")
    tried = responses.select(*key).distinct().withColumn("has_response", F.lit(True))
    return (
        names.join(tried, key, "left")
        .join(sizes, "landing_name", "left")
        .select(
            "landing_name",
            F.lit("weather").alias("kind"),
            F.when(F.col("n").isNotNull(), "landed")
            .when(F.col("has_response"), "failed")
            .otherwise("missing")
            .alias("outcome"),
            F.coalesce("n", F.lit(0)).cast("bigint").alias("rows_landed"),
        )
    )


def land_sources(
    spark: SparkSession, tables: str, target: str | None = None, folder: str | None = None
) -> DataFrame:
    """Land every pending input into ``target`` and report each outcome.

    Given a work ``folder``, what was fetched into it counts as well, and
    files land below it unless ``target`` says otherwise.

    Trips: the latest archive named like the landing name with .zip is
    unzipped when it holds the member. Weather: the latest usable response
    for the station and range is flattened. outcome is 'landed', 'failed'
    (sources exist, none usable) or 'missing'; rows_landed counts records.
    Names already landed in ``target`` are not pending, so a rerun lands nothing.
    """
    run = run_folder(spark, "land_sources")
    work = TableStore(spark, run)
    target = target or f"{folder or run}/{inputs.LANDED}"
    files.mkdirs(spark, target)
    pending = work.materialize(pending_requests(spark, tables, target), "pending")
    trips = land_trips(spark, inputs.trip_archives(spark, tables, folder), pending, target, work)
    weather = land_weather(spark, inputs.weather_responses(spark, tables, folder), pending, target, work)
    return work.materialize(trips.unionByName(weather), "landing_outcomes")


def end_to_end_run(
    spark: SparkSession, tables: str, station: str = jobs.STATION, folder: str | None = None
) -> DataFrame:
    """Land pending sources, prepare trips and weather, join by day and store the summary.

    All four jobs work in one ``folder``; they can be called one by one to the same effect.
    """
    folder = folder or run_folder(spark, "end_to_end_run")
    outcomes = land_sources(spark, tables, folder=folder)
    jobs.prepare_trips(spark, tables, folder)
    jobs.prepare_weather(spark, tables, folder)
    summary = jobs.daily_summary(spark, tables, station, folder)
    landed = outcomes.where(F.col("outcome") == "landed").count()
    record(spark, TableStore(spark, folder), "end_to_end_run", {"landed_files": landed})
    return summary
