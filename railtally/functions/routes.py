"""Route attributes derived from the origin and destination station names."""

from __future__ import annotations

from railtally.functions.expressions import any_of, literal

ENDPOINT_COLUMNS = ("origin_station", "destination_station")

# Prefix shared by all Paris termini. The trailing space excludes towns such as PARISOT.
HUB_PREFIX = "PARIS "
# Default country, unless the foreign stations lookup specifies another.
HOME_COUNTRY = "France"


def route_label(origin: str, destination: str) -> str:
    """Build a directional route label, or null if either station is null."""
    return f"concat({origin}, ' → ', {destination})"


def route_pair(origin: str, destination: str) -> str:
    """Build a label that is the same for both directions of a route."""
    return f"concat(least({origin}, {destination}), ' ↔ ', greatest({origin}, {destination}))"


def touches_hub(*stations: str, prefix: str = HUB_PREFIX) -> str:
    """Return 1 if any station matches the hub prefix, otherwise null if any station is null, otherwise 0."""
    return "int" + any_of(
        f"startswith({station}, {literal(prefix)})" for station in stations
    )
