import datetime as dt
from collections import defaultdict

import pytest

from envpanel.plans.fire_history import FEED_ADDRESS, backfill
from envpanel.session import read_table

HEADER = "country_id,latitude,longitude,bright_ti4,scan,track,acq_date,acq_time,satellite,instrument,confidence,version,bright_ti5,frp,daynight"
LINE = "LUM,12.5,101.5,330.1,0.4,0.5,2021-05-01,5,N,VIIRS,n,2.0NRT,290.0,FRP,D"


def day(n, month=5):
    return dt.date(2021, month, n)


def answers(spark, found):
    """Made-up answers of the feed: day to status and fire power of each line; None stands for a text without header."""
    rows = []
    for date, (status, powers) in found.items():
        body = "error" if powers is None else "\n".join([HEADER, *(LINE.replace("FRP", p) for p in powers)])
        url = FEED_ADDRESS.format(product="P", country="LUM", date=date)
        rows += [(url, status, body.encode())] * 2
    return spark.createDataFrame(rows, "url string, http_status int, content binary")


def stored(spark):
    return sorted((r.partition_date, -1.0 if r.frp is None else r.frp) for r in spark.table("fire_history").collect())


def test_days_are_replaced_and_failures_leave_them_alone(spark, tmp_path):
    requests = spark.createDataFrame(
        [("P", "LUM", day(n)) for n in (1, 1, 2, 3, 4)] + [("P", "LUM", day(1, 6))], "product string, country_id string, day date")
    first = {day(1): (200, ["1.5", "2"]), day(2): (200, ["4", ""]), day(3): (200, []), day(4): (200, None), day(9): (200, ["7"])}
    for _ in range(2):
        report = {tuple(r) for r in backfill(requests, answers(spark, first), str(tmp_path)).collect()}
        assert report == {("P", "LUM", day(1), 4, 0, 2, 4, 7.5), ("P", "LUM", day(1, 6), 1, 1, 0, 0, None)}
        assert stored(spark) == [(day(1), 1.5), (day(1), 2.0), (day(2), -1.0), (day(2), 4.0)]
        problems = {(r.day, r.problem) for r in spark.table("fire_history_problems").collect()}
        assert problems == {(day(4), "no_header"), (day(1, 6), "no answer")}
    second = {day(1): (503, ["9"]), day(2): (200, []), day(3): (200, ["3"])}
    report = [tuple(r) for r in backfill(requests.where("day < '2021-05-04'"), answers(spark, second), str(tmp_path)).collect()]
    assert report == [("P", "LUM", day(1), 3, 1, 1, 1, 3.0)]
    assert stored(spark) == [(day(1), 1.5), (day(1), 2.0), (day(3), 3.0)]


def test_report_matches_the_answers(spark, small, tmp_path):
    found = {r.url: r for r in read_table(spark, small, "fire_feed_answers").collect()}
    months = defaultdict(lambda: [0, 0, 0, 0, 0.0])
    for product, country, date in {tuple(r) for r in read_table(spark, small, "fire_feed_requests").select("product", "country_id", "day").collect()}:
        month = months[product, country, date.replace(day=1)]
        month[0] += 1
        answer = found.get(FEED_ADDRESS.format(product=product, country=country, date=date))
        if answer is None or answer.http_status != 200:
            month[1] += 1
            continue
        _, mark, text = bytes(answer.content).decode().partition("country_id")
        lines = [line.split(",") for line in text.splitlines()[1:] if line] if mark else []
        month[2] += not lines
        month[3] += len(lines)
        month[4] += sum(float(line[13] or 0) for line in lines)
    report = backfill(read_table(spark, small, "fire_feed_requests"), read_table(spark, small, "fire_feed_answers"), str(tmp_path)).collect()
    assert {(r.product, r.country_id, r.month): [r.n_days, r.failed_days, r.empty_days, r.n_detections, pytest.approx(r.frp_sum or 0.0)] for r in report} == months
    assert spark.table("fire_history").count() == sum(r.n_detections for r in report) > 0


def test_days_of_a_month_share_a_folder(spark, tmp_path):
    requests = spark.createDataFrame([("P", "LUM", day(n)) for n in range(1, 29)], "product string, country_id string, day date")
    backfill(requests, answers(spark, {day(n): (200, [str(n)]) for n in range(1, 29)}), str(tmp_path))
    backfill(requests.where("day = '2021-05-09'"), answers(spark, {day(9): (200, ["90", "91"])}), str(tmp_path))
    assert stored(spark) == sorted([(day(n), float(n)) for n in range(1, 29) if n != 9] + [(day(9), 90.0), (day(9), 91.0)])
    for table in ("payloads", "detections"):
        assert len({file.parent for file in (tmp_path / table).rglob("*.parquet")}) == 1
    assert spark.read.parquet(str(tmp_path / "payloads")).count() == 28
