-- Display metadata and attribute maps of each valid token document.
SELECT nft_address, token_address, token_id,
  CASE WHEN json_type(json_data, '$.normalized_metadata.name') = 'VARCHAR' THEN json_extract_string(json_data, '$.normalized_metadata.name') WHEN json_type(json_data, '$.normalized_metadata.name') = 'NULL' OR json_type(json_data, '$.normalized_metadata.name') IS NULL THEN NULL ELSE json_extract(json_data, '$.normalized_metadata.name')::VARCHAR END AS name,
  CASE WHEN json_type(json_data, '$.normalized_metadata.description') = 'VARCHAR' THEN json_extract_string(json_data, '$.normalized_metadata.description') WHEN json_type(json_data, '$.normalized_metadata.description') = 'NULL' OR json_type(json_data, '$.normalized_metadata.description') IS NULL THEN NULL ELSE json_extract(json_data, '$.normalized_metadata.description')::VARCHAR END AS description,
  CASE WHEN json_type(json_data, '$.normalized_metadata.animation_url') = 'VARCHAR' THEN json_extract_string(json_data, '$.normalized_metadata.animation_url') WHEN json_type(json_data, '$.normalized_metadata.animation_url') = 'NULL' OR json_type(json_data, '$.normalized_metadata.animation_url') IS NULL THEN NULL ELSE json_extract(json_data, '$.normalized_metadata.animation_url')::VARCHAR END AS animation_url,
  CASE WHEN json_type(json_data, '$.normalized_metadata.external_link') = 'VARCHAR' THEN json_extract_string(json_data, '$.normalized_metadata.external_link') WHEN json_type(json_data, '$.normalized_metadata.external_link') = 'NULL' OR json_type(json_data, '$.normalized_metadata.external_link') IS NULL THEN NULL ELSE json_extract(json_data, '$.normalized_metadata.external_link')::VARCHAR END AS external_link,
  CASE WHEN json_type(json_data, '$.normalized_metadata.image') = 'VARCHAR' THEN json_extract_string(json_data, '$.normalized_metadata.image') WHEN json_type(json_data, '$.normalized_metadata.image') = 'NULL' OR json_type(json_data, '$.normalized_metadata.image') IS NULL THEN NULL ELSE json_extract(json_data, '$.normalized_metadata.image')::VARCHAR END AS image,
  CASE WHEN json_type(json_data, '$.normalized_metadata.attributes') = 'ARRAY' THEN
    list_transform(json_extract(json_data, '$.normalized_metadata.attributes[*]'), lambda e:
      CASE WHEN json_type(e) = 'OBJECT' THEN map_from_entries(list_filter(list_transform(json_keys(e), lambda k:
        {'k': k, 'v': CASE WHEN json_type(e, '$."' || k || '"') = 'VARCHAR' THEN json_extract_string(e, '$."' || k || '"')
                          WHEN json_type(e, '$."' || k || '"') = 'NULL' THEN NULL
                          ELSE json_extract(e, '$."' || k || '"')::VARCHAR END}), lambda x: x.v IS NOT NULL)) END)
  END AS attributes
FROM (SELECT * FROM nft_token_raw WHERE json_valid(json_data)) v WHERE json_type(v.json_data::JSON) = 'OBJECT'
