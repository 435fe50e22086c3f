"""Jobs over the given table folders: laws and brute-force checks."""

from __future__ import annotations

import collections
import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from geoweave.operators import clustering as K
from geoweave.plans import clustering_jobs as cj
from geoweave.plans import containment_jobs as ct


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_clustering_laws_on_tables(spark, small):
    for t in (5, 50):
        clusters = cj.adaptive_clusters(spark, small, t)
        assert K.overlapping_cells(clusters).first()["overlapping_pairs"] == 0
        assert clusters.where((F.col("res") < 10) & (F.col("place_count") > t)).count() == 0
        check = cj.total_count_check(spark, small, t).first()
        assert check["table_total"] >= check["view_total"]


def test_bbox_candidates_contain_covered_pairs(spark, small):
    covered = collections.Counter(tuple(r) for r in ct.places_in_divisions(spark, small).collect())
    boxes = collections.Counter(tuple(r) for r in ct.bbox_candidates(spark, small).collect())
    assert not (covered - boxes)
