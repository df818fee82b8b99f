"""Lookalike images against a comparison of all pairs."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pytest
from glint.operators.lookalikes import POOLED, _boxes
from glint.operators.objects import UPLOAD_BUCKET, in_bucket


def test_boxes_part_unlike_images_and_join_near_ones():
    # Mean colours made up for the test: patterns of random colours, each with a neighbour at distance 8.
    draw = np.random.default_rng(5)
    images = draw.uniform(8, 247, (3000, POOLED))
    near = images + 8 * draw.choice([-1, 1], images.shape)
    boxes = _boxes(images)
    met = sum(int((n * (n - 1) // 2).sum()) for n in (np.unique(table, return_counts=True)[1] for table in boxes.T))
    assert met <= len(images)  # of 4.5 million pairs
    assert (boxes == _boxes(near)).any(axis=1).mean() >= 0.98
