-- uses: decode_vision, decode_audio, decode_location
SELECT *, 'video_stream' AS topic FROM decode_vision
UNION ALL BY NAME
SELECT *, 'audio_stream' AS topic FROM decode_audio
UNION ALL BY NAME
SELECT *, 'location_stream' AS topic FROM decode_location
