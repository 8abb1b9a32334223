"""Column expressions shared by the operators."""

from headway.functions.clock import (
    clock_hour, clock_minute_of_hour, clock_raw_hour, hour_label, service_hours,
    service_minute, window_label, wrapped_hours, wrapped_minute,
)
from headway.functions.keys import normalised_agency, stop_key, stop_number, stop_shape_key
