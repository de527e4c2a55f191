"""Column expressions used across the jobs.  All run inside the JVM (no Python UDFs)."""

from pulsekit.functions.text import java_split, ctrl_trim, normalize_text, composite_key, camel_case_name
from pulsekit.functions.net import ipv4_to_number
from pulsekit.functions.timefmt import day_of, hour_of, window_label, epoch_ms_to_ts

__all__ = [
    "java_split", "ctrl_trim", "normalize_text", "composite_key", "camel_case_name",
    "ipv4_to_number", "day_of", "hour_of", "window_label", "epoch_ms_to_ts",
]
