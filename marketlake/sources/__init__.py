"""Where data comes from: lake tables, the landing folder and the price API."""
