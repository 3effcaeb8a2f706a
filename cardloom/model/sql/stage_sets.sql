-- Kept set records, renamed, filled and typed.
-- uses: typed_sets, scope_sets
SELECT * FROM typed_sets WHERE id IN (SELECT code FROM scope_sets WHERE verdict = 'kept')
