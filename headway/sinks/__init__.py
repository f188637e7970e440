"""Writers: landing files, date partitions, staging exports, the serving table and the hot table."""
