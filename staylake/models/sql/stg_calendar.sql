SELECT * EXCLUDE (_source_file, _file_row, id_text, date_text) FROM typed_calendar
