"""Pairs of accounts with common photos equal a plain count over all pairs."""

import itertools
import random

import pytest

from tarmac.operators.shared_photos import sharing_pairs, user_photos


def _expected(owned, least):
    photos = {}
    for user, photo in owned:
        photos.setdefault(user, set()).add(photo)
    return {(a, b, len(photos[a] & photos[b]), len(photos[a]), len(photos[b]))
            for a, b in itertools.combinations(sorted(photos), 2) if len(photos[a] & photos[b]) >= least}


@pytest.mark.parametrize("least", [2, 3])
def test_pairs_equal_a_plain_count(spark, least):
    rng = random.Random(5)
    owned = {(f"u{rng.randrange(40)}", f"{rng.randrange(60)}") for _ in range(260)}
    owned |= {(f"u{u}", photo) for u in range(40) for photo in ("900", "901") if rng.random() < 0.8}  # photos that most accounts posted
    owned |= {("bot", str(p)) for p in range(60)}
    got = sharing_pairs(spark.createDataFrame(sorted(owned), "user_id string, photo_id string"), least).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == _expected(owned, least)


def test_repeats_headers_and_empty_ids_add_nothing(spark):
    # Post lines made up for this test.
    rows = [(user, photo, "f", "1") for user in ("a", "b") for photo in ("1", "01", "1", "", "PhotoId", "2 ")] + [("a", "7", "f", "1")] * 3
    owned = user_photos(spark.createDataFrame(rows, "user_id string, photo_id string, filter_name string, likes string"))
    assert sorted(map(tuple, owned.collect())) == [("a", "01"), ("a", "1"), ("a", "7"), ("b", "01"), ("b", "1")]
    assert sharing_pairs(owned).isEmpty() and sharing_pairs(owned.limit(0)).isEmpty()
    assert [tuple(r) for r in sharing_pairs(owned, 2).collect()] == [("a", "b", 2, 3, 2)]
