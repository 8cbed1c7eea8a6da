-- Directory of tenant organizations with flags, labels and a numeric external id.
SELECT o.id AS id_provider, o.name AS provider_name, o.contactName AS provider_contact_name,
       o.phone AS provider_contact_phone, o.email AS provider_contact_email,
       o.billingAddress AS billing_address_line1, o.city AS billing_address_city,
       o.state AS billing_address_state, o.postalCode AS billing_address_postal_code,
       TRY_CAST(nullif(regexp_replace(split_part(o.famlinkId, '/', 1), '[^0-9]', '', 'g'), '') AS INTEGER) AS id_external_provider,
       CAST(o.visitationOnSaturday AS INTEGER) AS fl_visitation_on_saturday,
       CAST(o.visitationOnSunday AS INTEGER) AS fl_visitation_on_sunday,
       o.bilingualSupportTypeId AS cd_bilingual_support_type,
       CASE o.bilingualSupportTypeId WHEN 1 THEN 'No language support offered'
            WHEN 2 THEN 'No, use interpreter' WHEN 3 THEN 'Yes, specifically these languages:' END AS bilingual_support_type,
       o.languagesSupported AS languages_supported,
       o.holidayAvailabilityTypeId AS cd_holiday_availability_type,
       CASE o.holidayAvailabilityTypeId WHEN 1 THEN 'Open all holidays (normal hours)'
            WHEN 2 THEN 'Open all holidays (modified hours)' WHEN 3 THEN 'Open some holidays (call for details)'
            WHEN 4 THEN 'Closed only on these holidays:' END AS holiday_availability_type,
       o.holidaysClosed AS holiday_closed,
       CAST(o.searchable AS INTEGER) AS fl_searchable,
       CAST(o.routingOrg AS INTEGER) AS fl_routing_organization,
       CAST(o.hasSocialWorkers AS INTEGER) AS fl_has_social_workers,
       o.createdAt AS dt_create, o.updatedAt AS dt_update, o.deletedAt AS dt_deleted
FROM organizations o
WHERE o.id IN (SELECT contractedOrganizationId FROM organization_contracts WHERE contractOwnerId = 21)
