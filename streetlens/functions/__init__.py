"""Scalar feature functions: pure ``Column`` expressions, JVM-side and codegen-friendly."""

from streetlens.functions.traffic import density_score, traffic_density
from streetlens.functions.weather import (
    heat_index,
    humidex,
    humidity_level,
    kelvin_to_celsius,
    thermal_comfort,
    wind_direction,
)
from streetlens.functions.calendar import (
    calendar_columns,
    execution_hour,
    part_of_day,
    part_of_day_order,
    period_label,
    safe_date,
)
from streetlens.functions.bundles import (
    generate_date_time_columns,
    generate_traffic_features,
    generate_weather_features,
)

__all__ = [
    "density_score",
    "traffic_density",
    "kelvin_to_celsius",
    "humidity_level",
    "thermal_comfort",
    "wind_direction",
    "humidex",
    "heat_index",
    "execution_hour",
    "part_of_day",
    "part_of_day_order",
    "calendar_columns",
    "period_label",
    "safe_date",
    "generate_traffic_features",
    "generate_weather_features",
    "generate_date_time_columns",
]
