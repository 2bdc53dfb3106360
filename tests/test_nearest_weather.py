"""The nearest place with a weather value, looked up once for many hours."""

from __future__ import annotations

import numpy as np

from pedalstats.operators import nearest_weather


def test_hours_share_the_stations_next_to_a_place(monkeypatch):
    draw = np.random.default_rng(4)
    # Whole numbers give equal distances, several sites at one position and equal values.
    stations, places = draw.integers(0, 30, (700, 2)).astype(float), draw.integers(-3, 33, (300, 2)).astype(float)
    site_rank, values = draw.integers(0, 500, 700), draw.integers(0, 9, (700, 12)).astype(float)
    place, hour = (x.ravel() for x in np.meshgrid(np.arange(300), np.arange(12)))
    compared = []
    one_hour = nearest_weather.nearest_values

    def counted(asked, *weather):
        compared.append(len(asked))
        return one_hour(asked, *weather)

    monkeypatch.setattr(nearest_weather, "nearest_values", counted)
    for missing in (0, 0.1, 0.97, 1):
        seen = np.where(draw.random(values.shape) < missing, np.nan, values)
        seen[:, 5] = np.nan
        found = nearest_weather.values_by_hour(places, stations, site_rank, seen, place, hour)
        expected = [one_hour(places, stations, site_rank, seen[:, h]) for h in range(12)]
        for got, column in zip(found, zip(*expected)):
            np.testing.assert_array_equal(got, np.concatenate(column))
    compared.clear()
    apart = draw.random((700, 2))
    nearest_weather.values_by_hour(places / 30, apart, site_rank, values, place, hour)
    assert compared == []


def test_nearest_stations_of_each_place():
    draw = np.random.default_rng(6)
    places, stations = draw.random((500, 2)), draw.random((900, 2))
    away = np.sqrt(((places[:, None] - stations) ** 2).sum(axis=2))
    for k in (1, 8, 1000):
        near, distance = nearest_weather.nearest_stations(places, stations, k)
        np.testing.assert_array_equal(near, np.argsort(away, axis=1)[:, :k])
        np.testing.assert_allclose(distance, np.sort(away, axis=1)[:, :k])
