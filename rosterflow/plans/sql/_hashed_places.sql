SELECT *, (('0x' || md5(postcode)[:16])::UBIGINT::UHUGEINT * '18446744073709551616'::UHUGEINT
    + ('0x' || md5(postcode)[17:])::UBIGINT::UHUGEINT)::VARCHAR AS zip
FROM postal_places
