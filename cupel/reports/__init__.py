"""Reports on the Bronze, Silver and Gold layers for analysts and dashboard tools."""
