"""Reading, landing and writing tables: fixed schemas, file-drop landing and snapshot layout."""
