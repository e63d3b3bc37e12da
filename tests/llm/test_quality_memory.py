"""What rating texts holds in memory."""

import tracemalloc

import numpy as np
import pyarrow as pa

from barlake.llm.quality import GradeModel
from tests.llm.conftest import words


def test_rating_many_texts_holds_little_memory():
    model = GradeModel(pa.array(["good text", "BAD 123"]), np.array([1.0, 0.0]), rounds=2)
    texts = pa.array([" ".join(words(i % 50, 800)) for i in range(2000)])
    model.sums(texts[:10])
    tracemalloc.start()
    sums = model.sums(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 64 << 20
    assert np.allclose(sums[:50], sums[50:100]) and np.allclose(sums[7], model.sums(texts[7:8]))
