"""Writers for workbooks, sorted text files and relational databases."""
