"""Country indicators from wide-format spreadsheets, with one row per country and one column per year."""
