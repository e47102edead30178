"""Column-level functions: scalar survey formulas as Spark expressions."""

from trawlspark.functions.columns import (
    capture_efficiency,
    decade_class,
    depth_layers,
    length_class,
    length_label,
    normalize_ship_name,
    raise_length_distribution,
    snapshot_filename,
    swept_area_density,
)
from trawlspark.functions.projection import AlbersProjection

__all__ = [
    "AlbersProjection",
    "capture_efficiency",
    "decade_class",
    "depth_layers",
    "length_class",
    "length_label",
    "normalize_ship_name",
    "raise_length_distribution",
    "snapshot_filename",
    "swept_area_density",
]
