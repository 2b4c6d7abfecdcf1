"""The model's input layers and its feature table, worked out by hand."""

import math

import numpy as np
import pytest
from favscope.operators import vocabulary
from favscope.plans import scoring


def test_feature_table_by_hand(spark):
    # Made-up posts: the second has no creation time and takes the third's.
    rows = [(1, "2007-02-10 02:00:00.5", "s", "b a x", 1), (2, None, "e", "a", 2), (3, "2007-02-10 04:59:00", "q", "", 6)]
    live = spark.createDataFrame([(*r, 0, 0, 7, "png", 1) for r in rows], """id long, created_at string, rating string, tag_string string,
        fav_count long, up_score long, down_score long, comment_count long, file_ext string, uploader_id long""")
    vocab = spark.createDataFrame([("b", 1, 1), ("a", 5, 2)], "name string, post_count long, tag_id int")
    features, scaler, _ = scoring.build_features(live, vocab, vocabulary.FEATURE_RATING_CODES, k=3)
    got = {r.id: r for r in features.collect()}
    wide = math.sqrt(4 / 3)  # hours are 2, 4 and 4
    assert [got[k].age for k in (1, 2, 3)] == pytest.approx([-2 / wide, 0, 0])
    assert [got[k].fav_count for k in (1, 2, 3)] == pytest.approx([-1 / math.sqrt(7), 0, 4 / math.sqrt(7)])
    assert [got[k].tag_count for k in (1, 2, 3)] == pytest.approx([2 / math.sqrt(4 / 3), 0, 0])
    assert [got[k].comment_count for k in (1, 2, 3)] == [0, 0, 0]
    assert [got[k].rating for k in (1, 2, 3)] == [2, 0, 1]
    assert [got[k].id_tag for k in (1, 2, 3)] == [[1, 2, 0], [2, 0, 0], [0, 0, 0]]
    assert {r.measure: r.median for r in scaler.collect()}["fav_count"] == 2
