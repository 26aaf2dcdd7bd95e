SELECT fila_id, table_name, column_name FROM (${sheet_cells}) WHERE required AND cell IS NULL
