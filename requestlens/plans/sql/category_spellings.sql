-- with: model_views
SELECT complaint_type, COUNT(*) AS requests,
  coalesce(complaint_type IN ('Animal Abuse', 'Animal-Abuse', 'Unsanitary Animal Pvt Property', 'Dead Animal', 'Unsanitary Animal Facility', 'Animal Facility - No Permit', 'Blocked Driveway', 'Dirty Conditions'), false) AS in_scope,
  CASE lower(regexp_replace(regexp_replace(complaint_type, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))
    WHEN 'animal abuse' THEN 'Animal Abuse'
    WHEN 'animal-abuse' THEN 'Animal Abuse'
    WHEN 'unsanitary animal pvt property' THEN 'Unsanitary Animal Pvt Property'
    WHEN 'dead animal' THEN 'Dead Animal'
    WHEN 'unsanitary animal facility' THEN 'Unsanitary Animal Facility'
    WHEN 'animal facility - no permit' THEN 'Animal Facility - No Permit'
    WHEN 'blocked driveway' THEN 'Blocked Driveway'
    WHEN 'dirty conditions' THEN 'Dirty Conditions'
  END AS loose_match
FROM snapshot
GROUP BY complaint_type
