SELECT sum((has_exclusions AND has_extras)::INT)::BIGINT AS items FROM lines WHERE delivered
