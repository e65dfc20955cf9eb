"""Writers for tables, spreadsheet files and archives. They never delete data."""
