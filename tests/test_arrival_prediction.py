import datetime as dt
import glob
import math

import pytest
from pyspark.ml import PipelineModel

from tarmac.plans import arrival_prediction as A
from tarmac.plans.flights import flight_timeline
from tarmac.tables import read_table
from tests.conftest import rows_of, tables_dir
from tests.helpers import EVENTS_SCHEMA, write_table

NOON = dt.datetime(2025, 4, 10, 12, tzinfo=dt.timezone.utc)


def flight(number, event, when, *, late="0", taxi="10", miles="500", arrival_delay=""):
    """A record made up for the test: scheduled from 12:00 to 14:00."""
    fields = [""] * 32
    text = f"{when:%Y-%m-%d %H:%M:%S}"
    day = f"{when:%Y-%m-%d}"
    values = {
        1: day, 2: "XX", 5: number, 9: "AAA", 13: "BBB", 14: f"{day} 12:00:00", 15: text, 16: late, 17: taxi, 18: text,
        21: f"{day} 14:00:00", 22: text, 23: arrival_delay, 26: miles, 28: "1", 29: "2", 31: "3", 32: "4",
    }
    for position, value in values.items():
        fields[position - 1] = str(value)
    return event, when, ",".join(fields)


def log_of(spark, rows):
    return spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], EVENTS_SCHEMA)


def earlier_flights(n=60):
    rows = []
    for i in range(n):
        late, taxi = i * 7 % 50, 5 + i % 9
        rows.append(flight(i, "wheelsoff", NOON, late=late, taxi=taxi))
        rows.append(flight(i, "arrived", NOON + dt.timedelta(hours=2), late=late, taxi=taxi, arrival_delay=late + taxi - 8))
    return rows


def predictions(spark, model, rows):
    scored = A.score_arrivals(A.flights_at_takeoff(log_of(spark, rows)), model)
    return {r["event_id"]: r["predicted_arr_delay"] for r in scored.collect()}


def test_model_finds_what_delay_and_taxiing_add(spark):
    model = A.fit_arrival_delay(log_of(spark, earlier_flights()))
    got = predictions(spark, model, [flight("a", "wheelsoff", NOON, late=30, taxi=12), flight("b", "wheelsoff", NOON, late=0, taxi=8)])
    assert got[0] == pytest.approx(34, abs=1) and got[1] == pytest.approx(0, abs=1)


@pytest.mark.parametrize("value", ["", "NA", "nan", "Infinity", "-1e300", "9" * 400, " 12.00 "])
def test_odd_fields_give_finite_predictions(spark, value):
    model = A.fit_arrival_delay(log_of(spark, earlier_flights(20)))
    rows = [flight("a", "wheelsoff", NOON, late=value), flight("b", "wheelsoff", NOON, taxi=value, miles=value)]
    rows.append(("wheelsoff", NOON, ",".join(rows[0][2].split(",")[:18])))
    got = predictions(spark, model, rows)
    assert set(got) >= {1, 2} and all(math.isfinite(p) for p in got.values())


def test_without_earlier_arrivals_every_flight_is_on_time(spark, scratch):
    rows = [flight("a", "wheelsoff", NOON, late=30), flight("b", "wheelsoff", NOON, late="")]
    assert set(predictions(spark, A.fit_arrival_delay(log_of(spark, rows)), rows).values()) == {0.0}
    write_table(spark, scratch, "flight_events", [], EVENTS_SCHEMA)
    assert A.predict_arrival_delay(spark, scratch).collect() == []


def test_newest_take_off_counts_and_later_rows_change_no_prediction(spark, scratch):
    day = A.LEARN_UNTIL + dt.timedelta(hours=12)
    rows = [*earlier_flights(), flight("a", "wheelsoff", day, late=5), flight("a", "wheelsoff", day + dt.timedelta(minutes=1), late=25)]
    later = [flight("a", "arrived", day + dt.timedelta(hours=3), late=25, arrival_delay=400), flight(1, "arrived", day, arrival_delay=-300)]
    found = []
    for name, log in (("one", rows), ("two", rows + later)):
        write_table(spark, f"{scratch}/{name}", "flight_events", [(i, *r) for i, r in enumerate(log)], EVENTS_SCHEMA)
        found.append(A.predict_arrival_delay(spark, f"{scratch}/{name}").collect())
    (one,), (two,) = found
    assert one["event_id"] == two["event_id"] == len(rows) - 1
    assert one["predicted_arr_delay"] == two["predicted_arr_delay"] == pytest.approx(27, abs=1)
    assert (one["arr_delay"], two["arr_delay"]) == (None, 400)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_predictions_beat_the_departure_delay_on_flights_not_learned_from(spark, scratch, tables):
    folder = tables_dir(tables)
    got = A.predict_arrival_delay(spark, folder, scratch).collect()
    assert len({r["event_id"] for r in got}) == len(got) > 800
    assert all(math.isfinite(r["predicted_arr_delay"]) and r["takeoff_time"] is not None for r in got)
    (run,) = glob.glob(f"{scratch}/predict_arrival_delay-*")
    error = spark.read.parquet(f"{run}/error").first()
    assert error["flights"] > 800 and error["mean_error"] < 0.7 * error["mean_error_of_departure_delay"]
    again = A.score_arrivals(A.flights_at_takeoff(read_table(spark, folder, "flight_events")), PipelineModel.load(f"{run}/model"))
    saved = {r["event_id"]: r["predicted_arr_delay"] for r in again.collect()}
    assert all(saved[r["event_id"]] == r["predicted_arr_delay"] for r in got)
    known = flight_timeline(spark, folder).where("wheelsoff_time IS NOT NULL").select("arr_delay")
    assert rows_of(known.collect()) == rows_of(again.select("arr_delay").collect())
