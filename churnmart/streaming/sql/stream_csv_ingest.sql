SELECT file_name, unnest(cleaned) FROM ${cleaned_records} WHERE is_sound
