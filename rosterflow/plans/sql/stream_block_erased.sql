SELECT * FROM {{decode_messages}} profiles
WHERE NOT EXISTS (
    FROM {{_erasure_values}} erased
    WHERE erased.username = profiles.username OR erased.email = lower(trim(profiles.email, ' '))
)
