"""Compare sensor ray distances with a reference implementation that ray-marches in one-metre steps."""

import numpy as np
import pytest

from axlework import jobs
from tests.support import by, source

RAY_ANGLES = np.array([-1.1, -0.6, -0.25, 0, 0.25, 0.6, 1.1])
ROUTE_ANGLES = np.linspace(0, 2 * np.pi, 40, endpoint=False)
ROUTES = {
    1: np.column_stack([np.cos(ROUTE_ANGLES), np.sin(ROUTE_ANGLES)])
    * (110 + 60 * np.sin(3 * ROUTE_ANGLES))[:, None],
    2: np.array([[-2000.0, 0], [3000, 0]]),
    3: np.array([[5.0, 5]]),
    4: np.array([[0.0, 0], [0, 0], [200, 0], [200, 34.5], [0, 34.5]]),
}


def reference_ray_distances(route, x, y, heading):
    steps = np.arange(1, 121)[:, None]
    points = np.stack(
        [
            x + steps * np.cos(heading + RAY_ANGLES),
            y + steps * np.sin(heading + RAY_ANGLES),
        ],
        -1,
    )[:, :, None]
    segments = np.roll(route, -1, axis=0) - route
    projection = (
        ((points - route) * segments).sum(-1)
        / np.maximum((segments**2).sum(-1), 1e-300)
    ).clip(0, 1)
    off_road = (
        np.linalg.norm(route + projection[..., None] * segments - points, axis=-1).min(
            -1
        )
        > 17 + 1e-9
    )
    return np.where(off_road.any(axis=0), off_road.argmax(axis=0) + 1, 120).tolist()


def test_ray_distances_match_ray_marching_reference(spark, both_plans):
    rng = np.random.default_rng(0)
    north = np.pi / 2
    poses = [
        (2, 0, 17, 0),
        (2, 0, 0, north),
        (3, 5, 5, 1),
        (4, 100, 0, north),
        (1, 9000, 0, 0),
    ]
    for route_id, route in ROUTES.items():
        for vertex in rng.choice(route, 60):
            poses.append(
                (route_id, *(vertex + rng.normal(0, 9, 2)), rng.uniform(-4, 4))
            )
    samples = [
        dict(
            zip(("route_id", "x", "y", "heading"), pose),
            trip_id=1,
            step=step,
            speed=11.0 if step else None,
        )
        for step, pose in enumerate(poses)
    ]
    invalid_samples = [
        {**samples[1], "step": -1, "heading": None},
        {**samples[1], "step": -2, "route_id": 99},
    ]
    points = [
        {"route_id": route_id, "idx": 3 * idx, "x": x, "y": y}
        for route_id, route in ROUTES.items()
        for idx, (x, y) in enumerate(route)
    ]
    tables = source(
        spark, trip_samples=samples + samples[:9] + invalid_samples, route_points=points
    )
    rays_df = jobs.trip_sensor_rays(spark, tables)
    rays_by_step = by(rays_df, "step")
    assert rays_df.count() == len(poses)
    assert [rays_by_step[step].distances for step in range(len(poses))] == [
        reference_ray_distances(ROUTES[r], *rest) for r, *rest in poses
    ]
    assert [rays_by_step[step].distances[3] for step in range(5)] == [
        120,
        18,
        18,
        52,
        1,
    ]
    assert rays_by_step[0].observation[7] is None and rays_by_step[
        2
    ].observation == pytest.approx([0.15] * 7 + [0.2])
