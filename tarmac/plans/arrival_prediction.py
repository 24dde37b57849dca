"""Predicts at take-off how late a flight will arrive, from flights that arrived before.

A linear model of what is known once the wheels leave the ground: the delay at departure, the time spent taxiing, the
distance and the time that the schedule allows. Fitting it adds the flights up to sums of a fixed size, however many
there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import tables
from tarmac.functions import payload as P
from tarmac.plans.flights import FLIGHT_KEY, newest, timeline_events
from tarmac.session import pin_utc, run_folder

LEARN_UNTIL = dt.datetime(2025, 4, 11, tzinfo=dt.timezone.utc)
# Positions in the payload of what a take-off says about the arrival.
TAKE_OFF_FIELDS = {P.DEPARTED.delay: "dep_delay", 17: "taxi_out", 26: "distance", 21: "scheduled_arrival"}
# What the model reads, in minutes and miles, and the range beyond which a value counts as the range's end.
INPUTS = {"dep_delay": (-1440, 1440), "taxi_out": (0, 1440), "distance": (0, 12_500), "scheduled_minutes": (0, 1440)}
ARRIVAL_DELAY = (-1440, 1440)


def within(value: Column, bounds: tuple[int, int]) -> Column:
    """``value`` moved into the bounds; null if it is null or not a number."""
    least, most = map(float, bounds)
    return F.when(value.isNotNull() & ~F.isnan(value), F.greatest(F.lit(least), F.least(F.lit(most), value)))


def flights_at_takeoff(log: DataFrame) -> DataFrame:
    """One row per flight that took off: event_id and takeoff_time of its wheelsoff row, that row's departure delay as
    written (``known_delay``), the model's inputs (null: unknown) and arr_delay, null while it hasn't arrived."""
    events = timeline_events(log, TAKE_OFF_FIELDS)
    minutes = (F.unix_timestamp(P.parse_time(F.col("scheduled_arrival"))) - F.unix_timestamp(P.parse_time(F.col("scheduled_departure")))) / 60
    inputs = {name: within(minutes if name == "scheduled_minutes" else P.to_delay(F.col(name)), bounds) for name, bounds in INPUTS.items()}
    rows = events.select("event_id", "event", "notify_time", "delay", *FLIGHT_KEY, P.to_delay(F.col("dep_delay")).alias("known_delay"), *[c.alias(n) for n, c in inputs.items()])
    flights = rows.groupBy(*FLIGHT_KEY).agg(
        newest("event_id", "wheelsoff").alias("event_id"),
        newest("notify_time", "wheelsoff").alias("takeoff_time"),
        *[newest(name, "wheelsoff").alias(name) for name in ("known_delay", *INPUTS)],
        newest("delay", "arrived").alias("arr_delay"),
    )
    return flights.where(F.col("event_id").isNotNull()).drop(*FLIGHT_KEY)


def fit_arrival_delay(log: DataFrame) -> PipelineModel:
    """Learns from the flights of ``log`` that have arrived. An input that a flight lacks counts as the mean of the others'.

    One made-up flight, on time with all inputs 0, is always among them, so a log without arrivals gives a model too: it
    calls every flight on time.
    """
    arrived = flights_at_takeoff(log).select(*INPUTS, within(F.col("arr_delay"), ARRIVAL_DELAY).alias("label")).where("label IS NOT NULL")
    on_time = log.sparkSession.range(1).select(*[F.lit(0.0).alias(c) for c in (*INPUTS, "label")])
    filled = [f"{name}_filled" for name in INPUTS]
    steps = [
        Imputer(inputCols=list(INPUTS), outputCols=filled),
        VectorAssembler(inputCols=filled, outputCol="features"),
        LinearRegression(solver="normal", regParam=0.01, predictionCol="predicted_arr_delay"),
    ]
    return Pipeline(stages=steps).fit(arrived.unionByName(on_time))


def score_arrivals(flights: DataFrame, model: PipelineModel) -> DataFrame:
    """``flights`` as ``flights_at_takeoff`` gives them, with predicted_arr_delay in minutes."""
    return model.transform(flights).select(*flights.columns, "predicted_arr_delay")


def prediction_error(scored: DataFrame) -> DataFrame:
    """One row: how many flights have a known delay at departure and arrival, how many minutes the predictions are off on
    average, and how many it would be if every flight arrived as late as it left."""
    known = scored.where("abs(arr_delay) < double('Infinity') AND abs(known_delay) < double('Infinity')")
    return known.agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg(F.abs(F.col("arr_delay") - F.col("predicted_arr_delay"))).alias("mean_error"),
        F.avg(F.abs(F.col("arr_delay") - F.col("known_delay"))).alias("mean_error_of_departure_delay"),
    )


def predict_arrival_delay(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The predicted and, where known, real arrival delay of every flight that took off from ``LEARN_UNTIL`` on.

    Only rows notified before then are learned from. The run's folder keeps the ``model``, which ``PipelineModel.load``
    reads to score later take-offs, the ``predictions``, and their ``error`` on these flights, none of which it has seen.
    """
    pin_utc(spark)
    folder = run_folder(spark, "predict_arrival_delay", work_dir)
    log = tables.read_table(spark, tables_dir, tables.FLIGHT_EVENTS)
    fit_arrival_delay(log.where(F.col("notify_time") < F.lit(LEARN_UNTIL))).save(f"{folder}/model")
    flights = flights_at_takeoff(log).where(F.col("takeoff_time") >= F.lit(LEARN_UNTIL))
    scored = score_arrivals(flights, PipelineModel.load(f"{folder}/model"))
    scored.write.parquet(f"{folder}/predictions")
    scored = spark.read.schema(scored.schema).parquet(f"{folder}/predictions")
    prediction_error(scored).write.parquet(f"{folder}/error")
    return scored.select("event_id", "takeoff_time", "predicted_arr_delay", "arr_delay")
