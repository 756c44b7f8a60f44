"""Spark options for reading and writing spreadsheet-compatible CSV without altering values."""

CSV_DIALECT = {
    # Escape quotes by doubling them. By default Spark escapes with a backslash and treats an adjacent NUL specially.
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # With column pruning enabled, the parser can misread a quoted value that starts with a comma.
    "columnPruning": "false",
    "mode": "PERMISSIVE",
}
