"""Distances on a spherical Earth. Coordinates are in degrees and lengths in metres."""

import math

EARTH_RADIUS = 6_371_000


def haversine_distance(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    """Compute the great-circle distance with the haversine formula."""
    haversine = f"""pow(sin(radians({lat_b} - {lat_a}) / 2), 2)
        + cos(radians({lat_a})) * cos(radians({lat_b}))
        * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)"""
    return f"({2 * EARTH_RADIUS} * asin(sqrt(least({haversine}, 1D))))"


def to_cartesian(lat: str, lon: str) -> dict[str, str]:
    """Convert to geocentric ``x``, ``y``, ``z``, avoiding edge cases at the poles and antimeridian."""
    return {
        "x": f"{EARTH_RADIUS} * cos(radians({lat})) * cos(radians({lon}))",
        "y": f"{EARTH_RADIUS} * cos(radians({lat})) * sin(radians({lon}))",
        "z": f"{EARTH_RADIUS} * sin(radians({lat}))",
    }


def chord_length(surface_distance: float) -> float:
    """Convert a great-circle distance to the straight-line distance between its endpoints."""
    return 2 * EARTH_RADIUS * math.sin(surface_distance / (2 * EARTH_RADIUS))


def z_order(lat: str, lon: str) -> str:
    """Compute a Z-order (Morton) sort key, which approximately preserves spatial locality."""

    # Parsing the binary digits as base 4 leaves every other bit free for interleaving.
    def spread_bits(degrees: str) -> str:
        return f"cast(conv(bin(floor(({degrees} + 180) * 4e6)), 4, 10) AS bigint)"

    return f"({spread_bits(lat)} * 2 + {spread_bits(lon)})"
