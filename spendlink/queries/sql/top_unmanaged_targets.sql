-- uses: call_lists
SELECT * EXCLUDE (call_list) FROM call_lists WHERE call_list = 'top_unmanaged_targets'
