"""Import tables from and export tables to a relational database."""
