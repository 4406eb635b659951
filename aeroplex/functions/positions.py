"""An airport's position worked out from its distances to others."""

from __future__ import annotations

import numpy as np

EARTH_RADIUS_MILES = 3959.0
#: How much the error of a found position may exceed the least possible, in miles.
TOLERANCE = 0.5
#: Distances worked out at once.
BATCH = 1 << 20


def distance_error(places: np.ndarray, airports: np.ndarray, miles: np.ndarray) -> np.ndarray:
    """Root mean square difference between great-circle distances and ``miles``, for each place.

    Places and airports are rows of latitude and longitude in radians.
    """
    found = []
    for part in np.array_split(places, len(places) * len(miles) // BATCH + 1):
        lat, lon = part[:, :1], part[:, 1:]
        half = np.sin((lat - airports[:, 0]) / 2) ** 2 + np.cos(lat) * np.cos(airports[:, 0]) * np.sin((lon - airports[:, 1]) / 2) ** 2
        apart = 2 * EARTH_RADIUS_MILES * np.arcsin(np.sqrt(np.clip(half, 0, 1)))
        found.append(np.sqrt(np.mean((apart - miles) ** 2, axis=1)))
    return np.concatenate(found)


def locate(latitudes, longitudes, miles) -> tuple[float, float]:
    """Latitude and longitude in degrees whose distance error is within ``TOLERANCE`` of the least on Earth.

    Moving a place by a mile changes its error by a mile at most. So a field of the map
    whose centre's error, less the way to its corner, isn't better than the best place
    found can be left out; the others are quartered.
    """
    airports, miles = np.radians(np.column_stack([latitudes, longitudes])), np.asarray(miles, dtype=float)
    half = np.radians(5.0)
    fields = np.stack(np.meshgrid(np.arange(-np.pi / 2 + half, np.pi / 2, 2 * half), np.arange(-np.pi + half, np.pi, 2 * half)), axis=-1).reshape(-1, 2)
    best, place = np.inf, fields[0]
    while len(fields):
        errors = distance_error(fields, airports, miles)
        least = int(np.argmin(errors))
        if errors[least] < best:
            best, place = errors[least], fields[least]
        to_corner = EARTH_RADIUS_MILES * half * (1 + np.cos(fields[:, 0]))
        fields, half = fields[errors - to_corner < best - TOLERANCE], half / 2
        fields = (fields[:, None, :] + half * np.array([[-1, -1], [-1, 1], [1, -1], [1, 1]])).reshape(-1, 2)
    return float(np.degrees(place[0])), float(np.degrees(place[1]))
