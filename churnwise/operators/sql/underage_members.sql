-- Members with a stated age below 18.
SELECT msno, bd FROM member_profiles WHERE bd IS NOT NULL AND bd < 18
