"""The JSON feed of web orders: parsing, schema discovery and cleaning."""
