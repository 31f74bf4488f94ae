select definition_id, sha256, file_count, byte_count
from definitions join fingerprints using (definition_id)
where stage = 'live'
