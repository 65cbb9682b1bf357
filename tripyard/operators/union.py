"""UNION ALL of the staged services, tagged with the service type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.schemas import MONEY, UNION_COLUMNS

# Values given to columns a service does not have (yellow trips are street hails and
# carry no e-hail fee).
YELLOW_DEFAULTS = {"trip_type": (1, "bigint"), "ehail_fee": (0, MONEY)}


def union_services(frames: dict[str, DataFrame],
                   defaults: dict[str, dict[str, tuple]] | None = None,
                   columns: list[str] = UNION_COLUMNS) -> DataFrame:
    """Tag each staged frame with its service name and union them by column name.

    ``defaults`` maps a service to ``{column: (value, type)}`` for columns it lacks;
    a column missing with no default becomes a typed null.
    """
    defaults = {"yellow": YELLOW_DEFAULTS} if defaults is None else defaults
    parts = []
    for service, frame in frames.items():
        extra = defaults.get(service, {})
        cols = []
        for name in columns:
            if name == "service_type":
                cols.append(F.lit(service).alias("service_type"))
            elif name in frame.columns:
                cols.append(F.col(name))
            elif name in extra:
                value, dtype = extra[name]
                cols.append(F.lit(value).cast(dtype).alias(name))
            else:
                raise ValueError(f"{service} trips lack column {name!r} and it has no default")
        parts.append(frame.select(*cols))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
