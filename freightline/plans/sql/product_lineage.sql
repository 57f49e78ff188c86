SELECT DISTINCT material_id, copied_from FROM materials WHERE length(copied_from) > 1
