"""City spelling groups: built edge cases and a brute-force regrouping."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter, defaultdict

from incidentkit import jobs
from incidentkit.plans.dimensions import resolve_state_names
from incidentkit.plans.names import city_name_matching
from incidentkit.sources.files import read_states
from incidentkit.sources.schema import INCIDENTS_RAW_SCHEMA
from tests.conftest import sf_dir
from tests.fixtures import REPORTED, states_frame, ts

# Made-up places; the variants are what reporters type.
_CITIES = [
    ("Alder", "Saint-Éloi", 3),
    ("Alder", "saint eloi ", 1),
    ("Alder", "SAINT ÉLOI", 1),
    ("Alder", "St. Eloi", 1),
    ("Alder", "Ostdalburg", 2),
    ("Alder", "Ostdalburg County", 1),
    ("Alder", "Nor Falls", 2),
    ("Alder", "Tor Falls", 2),
    (" alder", "Nor  Falls", 1),
    ("Birch", "Saint-Éloi", 1),
    ("Birch", None, 4),
    (None, "Eden", 1),
    ("Nowhere", "Eden", 1),
]


def _rows():
    out, next_id = [], 1
    for state, city, n in _CITIES:
        for _ in range(n):
            out.append(
                (next_id, ts("2020-05-01 00:00:00"), state, city, None, 0, 1, REPORTED)
            )
            next_id += 1
    return out


def test_variants_share_a_canonical_name(spark):
    inc = spark.createDataFrame(_rows(), INCIDENTS_RAW_SCHEMA)
    got = {
        (r.state, r.city): (r.canonical_city, r.n_incidents, r.canonical_incidents, r.n_variants)
        for r in city_name_matching(states_frame(spark), inc).collect()
    }
    eloi = ("Saint-Éloi", 3, 6, 4)
    assert got[("Alder", "Saint-Éloi")] == eloi
    assert got[("Alder", "saint eloi ")] == ("Saint-Éloi", 1, 6, 4)
    assert got[("Alder", "SAINT ÉLOI")] == ("Saint-Éloi", 1, 6, 4)
    assert got[("Alder", "St. Eloi")] == ("Saint-Éloi", 1, 6, 4)
    # a county keeps its own name; one-letter differences are other places
    assert got[("Alder", "Ostdalburg")] == ("Ostdalburg", 2, 2, 1)
    assert got[("Alder", "Ostdalburg County")] == ("Ostdalburg County", 1, 1, 1)
    assert got[("Alder", "Tor Falls")] == ("Tor Falls", 2, 2, 1)
    # the " alder" report joins Alder; its spelling joins Nor Falls
    assert got[("Alder", "Nor Falls")] == ("Nor Falls", 2, 3, 2)
    assert got[("Alder", "Nor  Falls")] == ("Nor Falls", 1, 3, 2)
    # the same name in another state is another group; NULL cities are left out
    assert got[("Birch", "Saint-Éloi")] == ("Saint-Éloi", 1, 1, 1)
    assert not any(city is None for _, city in got)
    assert got[(None, "Eden")] == ("Eden", 1, 1, 1)
    assert got[("Nowhere", "Eden")] == ("Eden", 1, 1, 1)
    assert len(got) == 12


def _key(city: str) -> str:
    folded = "".join(
        ch for ch in unicodedata.normalize("NFKD", city) if not unicodedata.combining(ch)
    ).lower()
    folded = re.sub(r"[-‐-―.,'‘’`]+", " ", folded)
    words = folded.split()
    spelled = {"st": "saint", "ste": "sainte", "ft": "fort", "mt": "mount"}
    return " ".join(spelled.get(w, w) for w in words)


def test_groups_match_a_brute_force_regrouping(spark):
    folder = sf_dir("sf0.01")
    states = read_states(spark, folder)
    inc = jobs.incidents(spark, folder)
    resolved = resolve_state_names(states, inc.select("state", "city")).collect()
    per_spelling = Counter((r.state_name, r.city) for r in resolved if r.city is not None)
    tidy = defaultdict(Counter)
    spellings = defaultdict(set)
    for (state, city), n in per_spelling.items():
        group = (state, _key(city))
        tidy[group][" ".join(city.split())] += n
        spellings[group].add(city)
    expected = {}
    for group, counts in tidy.items():
        canonical = min(counts, key=lambda name: (-counts[name], name.encode()))
        for city in spellings[group]:
            expected[(group[0], city)] = (
                canonical,
                per_spelling[(group[0], city)],
                sum(counts.values()),
                len(spellings[group]),
            )
    got = {
        (r.state, r.city): (r.canonical_city, r.n_incidents, r.canonical_incidents, r.n_variants)
        for r in jobs.city_name_matching(spark, folder).collect()
    }
    assert got == expected
    assert any(v[3] > 1 for v in got.values())
