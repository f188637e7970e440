"""Column expressions shared by the operators: time, file names and strict JSON lines."""

from headway.functions.json_lines import (field_present, is_blank, parsed_fields, parsed_kind, records,
                                          select_where, with_parses)
from headway.functions.names import feed_epoch, feed_type_of, is_feed_file, is_trip_file
from headway.functions.time import epoch_to_instant, local_date, parse_day

__all__ = [
    "field_present", "is_blank", "parsed_fields", "parsed_kind", "records", "select_where",
    "with_parses", "feed_epoch", "feed_type_of", "is_feed_file", "is_trip_file", "epoch_to_instant",
    "local_date", "parse_day",
]
