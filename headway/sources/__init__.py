"""Readers: the given tables, the landing folder (files and lines), the snapshot archive, stored days."""
from headway.sources.landing import (list_landing_files, parse_trip_updates, parse_vehicle_positions,
                                     read_landing, read_landing_lines, trip_update_lines)
from headway.sources.tables import read_table

__all__ = ["list_landing_files", "parse_trip_updates", "parse_vehicle_positions", "read_landing",
           "read_landing_lines", "trip_update_lines", "read_table"]
