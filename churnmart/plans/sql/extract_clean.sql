SELECT src_pos, unnest(cleaned), total_source, is_sound FROM ${cleaned_extract}
