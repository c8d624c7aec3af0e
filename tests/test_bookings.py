"""Double bookings against a count of every single day.  The events are made up."""

import datetime as dt
import random
from collections import defaultdict

from spark_curate.operators.bookings import double_bookings

SCHEMA = "city string, venue string, start_date date, end_date date"


def day(n):
    return dt.date(2026, 1, 1) + dt.timedelta(days=n)


def by_single_days(events):
    held = defaultdict(lambda: defaultdict(set))
    for i, (city, venue, start, end) in enumerate(events):
        if city and venue and city.strip() and venue.strip() and start and end:
            for n in range((end - start).days + 1):
                held[city.strip(), venue.strip()][start + dt.timedelta(days=n)].add(i)
    found = set()
    for place, days in held.items():
        busy = sorted(d for d in days if len(days[d]) > 1)
        runs = []
        for d in busy:
            if not runs or d - runs[-1][-1] > dt.timedelta(days=1):
                runs.append([])
            runs[-1].append(d)
        found |= {(*place, r[0], r[-1], max(len(days[d]) for d in r), len(set().union(*(days[d] for d in r)))) for r in runs}
    return found


def test_equals_a_count_of_every_day(spark):
    rng = random.Random(5)
    events = []
    for _ in range(300):
        start = rng.randint(0, 250)
        events.append((rng.choice(["C", " C", "D"]), rng.choice(["V", "V\u00a0", "W", "X"]), day(start), day(start + rng.randint(-1, 4))))
    events += [(None, "V", day(1), day(2)), (" ", "V", day(1), day(2)), ("C", "V", None, day(2)), ("C", "V", day(2), None)] * 2
    found = double_bookings(spark.createDataFrame(events, SCHEMA)).collect()
    assert len(found) > 10
    assert {tuple(r) for r in found} == by_single_days(events)
    assert len(found) == len({tuple(r)[:3] for r in found})


def test_no_events(spark):
    assert double_bookings(spark.createDataFrame([], SCHEMA)).count() == 0
