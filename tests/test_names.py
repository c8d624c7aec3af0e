"""Standard spellings and double registrations against plain Python versions.  All events are made up."""

import datetime as dt
import random
import re
import unicodedata
from itertools import combinations

from spark_curate.operators.names import count_by_standard, standard_spellings

EVENT = "request_id string, entity string, title string, start_date date, end_date date"


def compared(text):
    bare = "".join(c for c in unicodedata.normalize("NFD", text or "")
                   if unicodedata.category(c) not in ("Mn", "Cf") and c != "ـ")
    return " ".join(bare.lower().split())


def test_spellings_of_one_name_get_the_most_frequent_one(spark):
    cities = ["أبها"] * 3 + ["ابها"] * 2 + [" أَبها "] + ["Jeddah", "JEDDAH", "jed\u200bdah"] + ["Riyadh", None, " ", "ـ"]
    df = spark.createDataFrame([(c, "x") for c in cities], "city string, kind string")
    table = standard_spellings(df, ["city", "kind"]).cache()
    found = {r["spelling"]: (r["standard"], r["events"]) for r in table.where("field = 'city'").collect()}
    assert found == {"أبها": ("أبها", 3), "ابها": ("أبها", 2), " أَبها ": ("أبها", 1),
                     "Jeddah": ("JEDDAH", 1), "JEDDAH": ("JEDDAH", 1), "jed\u200bdah": ("JEDDAH", 1),
                     "Riyadh": ("Riyadh", 1), None: (None, 1), " ": (None, 1), "ـ": (None, 1)}
    counts = {r["city"]: r["events"] for r in count_by_standard(table, "city").collect()}
    assert counts == {"أبها": 6, "JEDDAH": 3, "Riyadh": 1, None: 1, " ": 1, "ـ": 1}


def test_names_of_no_rows(spark):
    assert standard_spellings(spark.createDataFrame([], "city string"), ["city"]).count() == 0


def pairs_by_brute_force(events):
    best = {}
    for a, b in combinations(events, 2):
        if None in (a[0], b[0], *a[3:], *b[3:]) or a[0] == b[0] or a[3] > a[4] or b[3] > b[4]:
            continue
        one, two = (set(re.findall(r"[^\W_]+", compared(e[2]))) for e in (a, b))
        if compared(a[1]) == compared(b[1]) != "" and max(a[3], b[3]) <= min(a[4], b[4]) and one and two:
            share = len(one & two) / len(one | two)
            if 5 * len(one & two) >= 4 * len(one | two):
                key = tuple(sorted((a[0], b[0])))
                best[key] = max(share, best.get(key, 0))
    return best
