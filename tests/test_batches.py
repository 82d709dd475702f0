"""Tests that batch serialization is compact and lossless."""

import numpy as np
import pyarrow as pa
import pytest

from neighborframe.operators.batches import serialize_batch, deserialize_batch

VECTOR_TYPE = pa.list_(pa.field("element", pa.float64(), nullable=False))


def make_measurements(num_rows: int) -> np.ndarray:
    """Generate synthetic readings, rounded to one decimal place and then min-max scaled."""
    readings = (
        np.random.default_rng(4)
        .normal(0, np.linspace(0.5, 2, 11), (num_rows, 11))
        .round(1)
    )
    return (readings - readings.min(axis=0)) / np.ptp(readings, axis=0)


def make_batch(vectors, data_type=VECTOR_TYPE) -> pa.RecordBatch:
    return pa.record_batch(
        {"features": pa.array(list(vectors), data_type), "id": range(len(vectors))}
    )


def test_scaled_measurements_serialize_to_about_one_byte_per_value():
    points = make_measurements(4000)
    (payload,) = serialize_batch(make_batch(points))
    assert len(payload.as_py()) < 1.25 * points.size
    assert deserialize_batch(payload).equals(make_batch(points), check_metadata=True)


@pytest.mark.parametrize("noise", [0, 1e-9])
def test_vector_round_trip_is_bit_exact(noise):
    points = make_measurements(3000) + np.random.default_rng(5).normal(
        0, noise, (3000, 11)
    )
    points[10:17, 3] = 0.0, -0.0, np.nan, -np.nan, np.inf, -np.inf, 5e-324
    deserialized = deserialize_batch(serialize_batch(make_batch(points).slice(7))[0])
    assert (
        deserialized["features"].flatten().to_numpy().tobytes() == points[7:].tobytes()
    )
    assert deserialized["id"].to_pylist() == list(range(7, 3000))


@pytest.mark.parametrize("odd", [None, [], [1.0], [1.0, None]])
@pytest.mark.parametrize("usual", [0, 999])
def test_null_and_ragged_vectors_round_trip(odd, usual):
    batch = make_batch(
        [[1.0, 2.0]] * usual + [odd] * (1000 - usual), pa.list_(pa.float64())
    )
    assert deserialize_batch(serialize_batch(batch)[0]).equals(batch)
